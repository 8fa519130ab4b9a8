"""Inputs shared by the jobs: the current ratings and the three-way split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators.cleaning import LOG_COLUMNS, current_ratings
from ratewise.operators.splitting import split_report, three_way_split
from ratewise.session import files_fingerprint, mark_stored, materialize, store_path, stored_path, stored_table
from ratewise.sources.tables import catalogue, rating_log, table_path

# The current ratings R in SQL: valid rows, the greatest (ts, ingested_at,
# rating) per (user_id, item_id).  Shared by the SQL of most jobs.
CURRENT_RATINGS_CTE = """
valid_log AS (
  SELECT user_id, item_id, rating, ts, ingested_at FROM film_ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
R AS (
  SELECT user_id, item_id, rating, ts, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, item_id ORDER BY ts DESC, ingested_at DESC, rating DESC) AS rn
    FROM valid_log)
  WHERE rn = 1
)"""


# Part of the key of stored tables: change it whenever the cleaning rules change.
CLEANING_RULES = "clean-v1"


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The current ratings R of the folder's rating log, stored once per log and read by every job.

    Like the split below, the table lives under the checkpoint folder and is
    keyed by a fingerprint of the log's files.
    """
    key = f"{CLEANING_RULES}-{files_fingerprint(spark, table_path(folder, 'film_ratings'))}"
    stored = stored_table(spark, "current-ratings", key)
    if stored is None:
        path = store_path(spark, "current-ratings", key)
        stored = materialize(current_ratings(rating_log(spark, folder)), path=path)
        mark_stored(spark, path)
    return stored.select(*LOG_COLUMNS)


# Part of the stored split's key: change it whenever the split rules change,
# so that no table made under the old rules is reused.
SPLIT_RULES = f"{CLEANING_RULES}-split-v2"


def split_key(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 1) -> str:
    """The key of the stored split, and of what is fitted on it."""
    fingerprint = files_fingerprint(spark, table_path(folder, "film_ratings"))
    return f"{SPLIT_RULES}-f{fraction}-s{seed}-{fingerprint}"


def split_of(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """The three-way split of R, stored once per rating log and reused by every model job.

    The split is a pure function of the rating log and its parameters, and
    every tuning, evaluation and ranking job starts from it, so it is
    written once under the checkpoint folder (partitioned by split, with
    its size report beside it), keyed by a fingerprint of the log's files,
    the parameters and the rules' version, and read back by later jobs
    instead of being rebuilt.  Any change to the log's files changes the
    key, so a stale split is never read.  The store lives in the
    application's checkpoint folder, so reuse spans the jobs of one
    application.
    """
    key = split_key(spark, folder, fraction, seed)
    stored = stored_table(spark, "three-way-split", key)
    if stored is not None:
        return stored.select("user_id", "item_id", "rating", "ts", "split", "repaired_outer", "repaired_inner")
    path = store_path(spark, "three-way-split", key)
    split = three_way_split(current(spark, folder), fraction=fraction, seed=seed, path=path)
    split_report(split).write.parquet(f"{path}.report")
    mark_stored(spark, path)
    return split


def split_report_of(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Rows per split and repaired rows, as reported when the stored split was written."""
    split_of(spark, folder, fraction, seed)
    path = stored_path(spark, "three-way-split", split_key(spark, folder, fraction, seed))
    return spark.read.parquet(f"{path}.report")


def items_of(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue(spark, folder)
