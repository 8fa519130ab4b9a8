"""Raw rating export lines parsed as they arrive.

Parsing is a narrow per-line projection, so a micro-batch is parsed once,
kept for its two writes (typed rows and quarantine) and released.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.sources.exports import parse_rating_lines
from ratewise.streaming.batches import for_each_batch, read_batches, run_until_caught_up, write_batch

TYPED_COLUMNS = ["line_id", "file", "line_no", "user_id", "item_id", "rating", "ts"]

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def maintain_parsed_lines(line_stream: DataFrame, root: str) -> None:
    """Parse everything the line stream has now into ``<root>/rows`` and ``<root>/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch.withColumn("raw", F.col("line")), line="line")
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(parsed.where("ok").select(*TYPED_COLUMNS), f"{root}/rows", batch_id)
            bad = parsed.where(~F.col("ok")).select("line_id", "file", "line_no", F.col("raw").alias("line"))
            write_batch(bad, f"{root}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(for_each_batch(line_stream, handle), f"{root}/checkpoints")


def read_parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/rows", TYPED_SCHEMA).select(*TYPED_COLUMNS)


def read_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
