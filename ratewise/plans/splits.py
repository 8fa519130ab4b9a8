"""Split jobs: the seeded stratified holdout, its coverage, repair and the three-way split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.splitting import (
    cold_start_rows,
    covered_holdout,
    repair_holdout,
    stratified_split,
)
from ratewise.plans.common import CURRENT_RATINGS_CTE, current, split_of, split_report_of


def _outer_split(spark, folder):
    return stratified_split(current(spark, folder), fraction=0.1, seed=1)


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seed-1 stratified 10% holdout of the current ratings."""
    return _outer_split(spark, folder).select(
        "user_id", "item_id", "rating", "ts", "stratum", "is_holdout"
    )


def covered_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows whose user and item are both among the kept rows."""
    return covered_holdout(_outer_split(spark, folder))


def cold_start_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows no model fitted on the kept rows could score."""
    return cold_start_rows(_outer_split(spark, folder))


def repair_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """The outer split with cold-start rows returned to the kept side."""
    return repair_holdout(_outer_split(spark, folder)).select(
        "user_id", "item_id", "rating", "ts", "is_holdout", "was_repaired"
    )


def three_way_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, test and validation labels for every current rating."""
    return split_of(spark, folder).select("user_id", "item_id", "rating", "ts", "split")


def split_sql_ctes(source: str, prefix: str, seed: int, fraction_tenths: int = 1) -> str:
    """SQL CTEs for a stratified split and repair of relation ``source``.

    Defines ``{prefix}_split`` (rows with stratum and is_holdout) and
    ``{prefix}_repaired`` (rows with is_holdout and was_repaired).
    """
    return f"""
{prefix}_cuts AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS c
  FROM {source}
),
{prefix}_tagged AS (
  SELECT s.*, CAST(greatest(1, len(list_filter((SELECT c FROM {prefix}_cuts), lambda x: x < s.rating))) AS INTEGER) AS stratum,
         md5('{seed}:' || CAST(s.user_id AS VARCHAR) || ':' || CAST(s.item_id AS VARCHAR)) AS h
  FROM {source} s
),
{prefix}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, item_id) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n_stratum
  FROM {prefix}_tagged
),
{prefix}_split AS (
  SELECT user_id, item_id, rating, ts, stratum,
         rn <= (n_stratum * {fraction_tenths} + 9) // 10 AS is_holdout
  FROM {prefix}_ranked
),
{prefix}_repaired AS (
  SELECT user_id, item_id, rating, ts,
         is_holdout AND NOT was_repaired AS is_holdout, was_repaired
  FROM (
    SELECT s.*, s.is_holdout AND NOT (
        s.user_id IN (SELECT user_id FROM {prefix}_split WHERE NOT is_holdout)
        AND s.item_id IN (SELECT item_id FROM {prefix}_split WHERE NOT is_holdout)) AS was_repaired
    FROM {prefix}_split s)
)"""


SPLIT_CTES = (
    CURRENT_RATINGS_CTE
    + ","
    + split_sql_ctes("R", "outer", 1)
    + """,
dev AS (SELECT user_id, item_id, rating, ts FROM outer_repaired WHERE NOT is_holdout),"""
    + split_sql_ctes("dev", "inner", 2)
    + """,
three_way AS (
  SELECT user_id, item_id, rating, ts, 'validation' AS split FROM outer_repaired WHERE is_holdout
  UNION ALL
  SELECT user_id, item_id, rating, ts, CASE WHEN is_holdout THEN 'test' ELSE 'train' END
  FROM inner_repaired
)"""
)

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTES}\nSELECT user_id, item_id, rating, ts, stratum, is_holdout FROM outer_split"

COVERED_HOLDOUT_SQL = f"""WITH {SPLIT_CTES}
SELECT user_id, item_id, rating, ts FROM outer_split
WHERE is_holdout
  AND user_id IN (SELECT user_id FROM outer_split WHERE NOT is_holdout)
  AND item_id IN (SELECT item_id FROM outer_split WHERE NOT is_holdout)"""

COLD_START_ROWS_SQL = f"""WITH {SPLIT_CTES},
flags AS (
  SELECT user_id, item_id, rating, ts,
         user_id IN (SELECT user_id FROM outer_split WHERE NOT is_holdout) AS u,
         item_id IN (SELECT item_id FROM outer_split WHERE NOT is_holdout) AS i
  FROM outer_split WHERE is_holdout)
SELECT user_id, item_id, rating, ts,
       CASE WHEN NOT u AND NOT i THEN 'both' WHEN NOT u THEN 'user' ELSE 'item' END AS unseen
FROM flags WHERE NOT (u AND i)"""

REPAIR_HOLDOUT_SQL = f"WITH {SPLIT_CTES}\nSELECT user_id, item_id, rating, ts, is_holdout, was_repaired FROM outer_repaired"

THREE_WAY_SPLIT_SQL = f"WITH {SPLIT_CTES}\nSELECT user_id, item_id, rating, ts, split FROM three_way"


def split_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split sizes and repaired counts of the three-way split, as written beside the stored split."""
    return split_report_of(spark, folder).select(
        "split", "n_rows", "n_repaired_outer", "n_repaired_inner"
    ).orderBy(F.col("split"))


SPLIT_REPORT_SQL = f"""WITH {SPLIT_CTES}
SELECT split, count(*) AS n_rows, CAST(count_if(o.was_repaired) AS BIGINT) AS n_repaired_outer,
       CAST(count_if(coalesce(i.was_repaired, FALSE)) AS BIGINT) AS n_repaired_inner
FROM three_way JOIN outer_repaired o USING (user_id, item_id) LEFT JOIN inner_repaired i USING (user_id, item_id)
GROUP BY split"""
