"""Rating archives loaded as they arrive.

Each micro-batch unpacks its archives once (kept for the batch's writes),
parses both members, joins ratings to the same archive's catalogue and
appends the rows; unreadable archives are listed.  An archive is a single
row of the source, so it is processed in exactly one batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratewise.operators.ingest import ingest_archives
from ratewise.sources.archives import unpack_archives, unreadable_archives
from ratewise.streaming.batches import for_each_batch, read_batches, run_until_caught_up, write_batch

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

UNREADABLE_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def maintain_archive_load(archive_stream: DataFrame, root: str) -> None:
    """Load every archive the stream has now into ``<root>/ratings``; list bad ones in ``<root>/unreadable``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        unpacked = unpack_archives(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(ingest_archives(unpacked), f"{root}/ratings", batch_id)
            write_batch(unreadable_archives(unpacked), f"{root}/unreadable", batch_id)
        finally:
            unpacked.unpersist()

    run_until_caught_up(for_each_batch(archive_stream, handle), f"{root}/checkpoints")


def read_archive_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/ratings", RATINGS_SCHEMA).drop("batch_id")


def read_unreadable(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/unreadable", UNREADABLE_SCHEMA).drop("batch_id")
