"""Exact token-length histogram and what it answers for every context limit.

Documents are aggregated to one row per encoded length.  Suffix sums over
those rows then give, for any limit, how many documents fit, how many tokens
there are in all and how many stay when longer documents are truncated, so
no question about a limit reads the corpus again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lengths per block of the two-level sums; no window spans more rows than this.
BLOCK = 4096


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """One row per length: ``length``, ``n_documents``.  A null length counts as 0."""
    return docs.groupBy(F.coalesce(length.cast("long"), F.lit(0)).alias("length")).agg(
        F.count(F.lit(1)).alias("n_documents")
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit equal to each occurring length keeps.

    Returns ``length, n_documents, documents_over, tokens_over,
    tokens_total, tokens_truncated, share_within``: documents longer than the
    limit and their tokens, all tokens, the tokens left when every document
    is cut to the limit, and the share of documents that fit whole.  An
    empty table gives no rows.

    Sums run inside blocks of neighbouring lengths and over block totals, so
    a long tail of lengths never meets in one task.
    """
    blocked = histogram.withColumn("block", F.floor(F.col("length") / BLOCK))
    tokens = F.col("n_documents") * F.col("length")
    totals = blocked.groupBy("block").agg(
        F.sum("n_documents").alias("block_documents"), F.sum(tokens).alias("block_tokens")
    )
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select(
        "block",
        F.coalesce(F.sum("block_documents").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_tokens").over(everything).alias("tokens_total"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = blocked.select(
        "block",
        "length",
        "n_documents",
        F.coalesce(F.sum("n_documents").over(longer), F.lit(0)).alias("near_documents"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("near_tokens"),
    ).join(totals, "block")
    over, tokens_over = F.col("near_documents") + F.col("later_documents"), F.col("near_tokens") + F.col("later_tokens")
    return summed.select(
        "length",
        "n_documents",
        over.alias("documents_over"),
        tokens_over.alias("tokens_over"),
        "tokens_total",
        (F.col("tokens_total") - tokens_over + F.col("length") * over).alias("tokens_truncated"),
        (1 - over / F.col("all_documents")).alias("share_within"),
    )


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of all documents do not exceed, from :func:`context_limits`."""
    return limits.where(F.col("share_within") >= share).agg(F.min("length").alias("length"))


def truncated_total(limits: DataFrame, limit: int) -> DataFrame:
    """The tokens left when documents are cut to any ``limit``, from :func:`context_limits`.

    Between two occurring lengths, every longer document adds one token per
    step, so the next length above the limit is enough to tell.
    """
    above = limits.where(F.col("length") >= limit).agg(
        F.min_by(
            F.col("tokens_truncated") - (F.col("length") - limit) * (F.col("documents_over") + F.col("n_documents")),
            "length",
        ).alias("cut")
    )
    return above.crossJoin(limits.agg(F.max("tokens_total").alias("whole"))).select(
        F.coalesce("cut", "whole", F.lit(0)).alias("tokens")
    )
