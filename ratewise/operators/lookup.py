"""Joins of ratings with a table of one row per item, however popular an item is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares into which the rows of one key are dealt.
SHARES = 32


def look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` beside the columns of ``table``, which has one row per ``key``.

    One item can have a tenth of all ratings, which a plain join would sort
    in one task.  Here the rows of a key are dealt out by ``user_id``, and the
    short table is repeated for each share.  Its rows are hashed, so the long
    side is not sorted at all.
    """
    share = F.pmod(F.xxhash64("user_id"), F.lit(SHARES)).cast("int")
    repeated = table.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return rows.withColumn("_share", share).join(repeated.hint("shuffle_hash"), [key, "_share"], how).drop("_share")
