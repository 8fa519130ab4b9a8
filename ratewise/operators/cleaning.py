"""Validation and de-duplication of the rating log.

The log holds exact repeats, re-ratings (the same user and item again with
a later ``ts``), null keys and off-scale ratings.  The *current* rating of a
(user, item) pair is its valid row with the greatest (ts, ingested_at,
rating); this is the input of every analysis job.

The key (user_id, item_id) is almost unique, so combining rows before the
shuffle would only sort them once more: rows are dealt out by key first and
sorted once.  No key can be hot (a user rates an item once apart from
re-ratings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.ratings import is_valid_rating_row
from ratewise.sources.sinks import append_new_rows
from ratewise.sources.versions import compact, stored_rows

KEY = ["user_id", "item_id"]
LOG_COLUMNS = ["user_id", "item_id", "rating", "ts", "ingested_at"]

# Which row of a key wins: the greatest of these, compared in this order.
_VERSION = ["ts", "ingested_at", "rating"]


def _valid(log: DataFrame):
    return is_valid_rating_row(log.user_id, log.item_id, log.rating, log.ts)


def valid_rows(log: DataFrame) -> DataFrame:
    """Rows that pass validation, all versions of a key among them; a narrow filter, no shuffle."""
    return log.where(_valid(log)).select(*LOG_COLUMNS)


def current_ratings(log: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the latest valid rating of the pair."""
    latest = (
        log.where(_valid(log))
        .repartition(*KEY)
        .groupBy(*KEY)
        .agg(F.max(F.struct(*_VERSION)).alias("v"))
    )
    return latest.select(*KEY, "v.rating", "v.ts", "v.ingested_at")


def classify_rating_log(log: DataFrame) -> DataFrame:
    """Every log row with ``reason``: null for the kept row, else why it was set aside.

    Reasons, first that applies: null_user, null_item, null_ts, null_rating,
    bad_rating, repeat (valid and equal to the kept row), superseded.
    Invalid rows are labelled without a shuffle; only valid rows are
    partitioned by key to rank their versions.
    """
    valid = _valid(log)
    invalid = invalid_rows(log)
    by_key = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc() for c in _VERSION])
    version = F.struct(*_VERSION)
    ranked = (
        log.where(valid)
        .withColumn("rank", F.row_number().over(by_key))
        .withColumn("kept_version", F.first(version).over(by_key))
    )
    kept_or_not = ranked.select(
        *LOG_COLUMNS,
        F.when(F.col("rank") == 1, F.lit(None).cast("string"))
        .when(version == F.col("kept_version"), "repeat")
        .otherwise("superseded")
        .alias("reason"),
    )
    return kept_or_not.unionByName(invalid)


def rating_rejects(log: DataFrame) -> DataFrame:
    """Every log row that :func:`current_ratings` does not keep, with its reason."""
    return classify_rating_log(log).where(F.col("reason").isNotNull())


def invalid_rows(log: DataFrame) -> DataFrame:
    """Rows that fail validation, with their reason; a narrow filter, no shuffle."""
    return log.where(~_valid(log)).select(
        *LOG_COLUMNS,
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("item_id").isNull(), "null_item")
        .when(F.col("ts").isNull(), "null_ts")
        .when(F.col("rating").isNull(), "null_rating")
        .otherwise("bad_rating")
        .alias("reason"),
    )


def write_clean_log(log: DataFrame, path: str) -> dict[str, str]:
    """Write the current ratings and the quarantined rows in one pass.

    Every log row is written once, partitioned by ``status``:
    ``<path>/status=current`` holds the current ratings and
    ``<path>/status=rejected`` every other row with its reason.
    """
    status = F.when(F.col("reason").isNull(), "current").otherwise("rejected")
    classify_rating_log(log).withColumn("status", status).write.partitionBy("status").parquet(path)
    return {"current": f"{path}/status=current", "rejected": f"{path}/status=rejected"}


def merge_into_table(spark, path: str, batch: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Upsert a batch of log rows into the current-ratings table stored at ``path``, by key.

    The table is merged on read: the batch's valid rows are appended to
    ``path`` as they come and :func:`read_current_table` keeps the greatest
    (ts, ingested_at, rating) per key, so a batch row replaces the stored one
    exactly when it is newer.  Nearly all keys of a batch are unique, so
    sorting it by key before it is stored would save no space.  No stored file is rewritten
    or removed, a merge that fails leaves the table as it was, and merging
    the same batch again changes nothing.  Invalid batch rows are appended
    to ``quarantine_path`` with their reason.
    """
    valid_rows(batch).write.mode("append").parquet(path)
    if quarantine_path is not None:
        append_new_rows(invalid_rows(batch), quarantine_path)
    return read_current_table(spark, path)


def read_current_table(spark, path: str) -> DataFrame:
    """The current-ratings table at ``path``: the current row of every key among its stored rows."""
    return current_ratings(stored_rows(spark, path).select(*LOG_COLUMNS))


def compact_current_table(spark, path: str) -> DataFrame:
    """Store the table at ``path`` with one row per user and item; returns all its stored rows."""
    return compact(spark, path, lambda rows: current_ratings(rows.select(*LOG_COLUMNS)))
