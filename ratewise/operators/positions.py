"""Places and running totals in an order over a whole table, without a global window.

Rows are range-sorted across the cluster.  Within a range, places and totals
are computed by one task; the sums of all ranges before it are added on top.
Only those sums, one number per range, meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import materialize

# monotonically_increasing_id keeps the partition above this bit and the row within it below.
_ROW_BITS = 33


def _with_sum_before(placed: DataFrame, size: Column) -> DataFrame:
    """Add ``_before``: the sum of ``size`` over all ranges before the row's ``_range``."""
    sizes = placed.groupBy("_range").agg(size.alias("_size"))
    up_to_here = F.sum("_size").over(Window.orderBy("_range"))
    return placed.join(sizes.select("_range", (up_to_here - F.col("_size")).alias("_before")), "_range")


def with_position(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add ``name``: each row's place in ``order``, from 1 and without gaps."""
    placed = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_place", _ROW_BITS))
    within = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return _with_sum_before(placed, F.count(F.lit(1))).select(*df.columns, (F.col("_before") + within + 1).alias(name))


def with_running_total(df: DataFrame, amount: str, key: str, name: str = "running_total") -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows up to this one in ascending order of the unique ``key``."""
    placed = materialize(df.repartitionByRange(key).withColumn("_range", F.spark_partition_id()))
    within = F.sum(amount).over(Window.partitionBy("_range").orderBy(key))
    return _with_sum_before(placed.withColumn("_within", within), F.sum(amount)).select(
        *df.columns, (F.col("_before") + F.col("_within")).alias(name)
    )
