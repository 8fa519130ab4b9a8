"""Declared schemas and readers for the rating service's stored tables.

Tables are read with a declared schema rather than an inferred one, so a
file with a drifted type fails at the scan instead of deep inside a job.
Each table lives at ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "film_ratings": RATING_LOG_SCHEMA,
    "films": CATALOGUE_SCHEMA,
    "rating_lines": EXPORT_LINES_SCHEMA,
    "film_lines": EXPORT_LINES_SCHEMA,
    "rating_archives": ARCHIVE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def rating_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_ratings")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "films")


def rating_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def catalogue_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_lines")


def rating_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_archives")
