"""Profiles of a ratings table: sizes, distributions, activity and densities.

Charts are represented by the tables they would draw.  Every profile is a
grouped aggregate (partial, so hot keys are combined map-side) followed
by work on the small aggregated table; nothing is collected except
scalars such as a minimum or a bandwidth.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.bins import bin_index, lowest_bin
from ratewise.functions.ratings import star_band
from ratewise.session import materialize

HISTOGRAM_SCHEMA = "bin bigint, center double, n bigint"
DENSITY_SCHEMA = "i int, x double, density double"


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: n_ratings, n_users, n_items (exact distinct counts) and mean_rating.

    Users and items are counted apart: two distinct counts in one aggregate
    would shuffle every row once for each of them.
    """
    users = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total")
    )
    items = df.select("item_id").distinct().agg(F.count("item_id"))
    return users.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        F.count("user_id").alias("n_users"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating"),
    ).select("n_ratings", "n_users", items.scalar().alias("n_items"), "mean_rating")


def approx_dataset_summary(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`dataset_summary` but with HyperLogLog++ distinct counts (no shuffle of keys)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
        F.avg("rating").alias("mean_rating"),
    )


def rating_distribution(df: DataFrame) -> DataFrame:
    """Rows per rating value present, with band 'Whole' or 'Half'."""
    counts = df.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("rating", star_band(F.col("rating")).alias("band"), "n")


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def _value_counts(df: DataFrame, column: Column | str) -> DataFrame:
    """``v, w``: each value and its number of rows, stored so that ``df`` is computed once however often they are read."""
    values = df.select(F.col(column).alias("v") if isinstance(column, str) else column.alias("v")).where(F.col("v").isNotNull())
    return materialize(values.groupBy("v").agg(F.count(F.lit(1)).alias("w")), "value-counts")


def _histogram(counted: DataFrame, low: float | None, width: float, eps: float = 0.0) -> DataFrame:
    if low is None:
        return _empty(counted, HISTOGRAM_SCHEMA)
    first = lowest_bin(low, width, eps)
    binned = (
        counted.select(bin_index(F.col("v"), width, first, eps).alias("bin"), "w").groupBy("bin").agg(F.sum("w").alias("n"))
    )
    span = binned.agg(F.min("bin").alias("lo"), F.max("bin").alias("hi"))
    every = span.select(F.explode(F.sequence("lo", "hi")).alias("bin"))
    return every.join(binned, "bin", "left").select(
        F.col("bin").cast("bigint").alias("bin"),
        (F.col("bin") * F.lit(width)).alias("center"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def fixed_width_histogram(df: DataFrame, column: str, width: float, eps: float = 0.0) -> DataFrame:
    """Bins of ``width`` centred on multiples of it, right-closed, empty inner bins as 0."""
    counted = _value_counts(df, column)
    return _histogram(counted, counted.agg(F.min("v").alias("lo")).first()["lo"], width, eps)


def fixed_count_histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """``bins`` bins spanning the values: width (max - min) / (bins - 1).

    A constant column gives one bin 0 centred on the value.
    """
    counted = _value_counts(df, column)
    row = counted.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("w").alias("n")).first()
    if not row["n"]:
        return _empty(df, HISTOGRAM_SCHEMA)
    width = (row["hi"] - row["lo"]) / (bins - 1)
    if width == 0:
        return df.sparkSession.createDataFrame([(0, float(row["lo"]), int(row["n"]))], HISTOGRAM_SCHEMA)
    return _histogram(counted, row["lo"], width)


def activity_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per distinct ``key``: (key, n)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def activity_profile(counts: DataFrame, column: str = "n", probs=(0.05, 0.5, 0.95)) -> DataFrame:
    """Exact interpolated quantiles, mean and sample sd of a count column.

    Spark's exact ``percentile`` keeps one counter per distinct count, which
    stays small however many keys there are.
    """
    value = F.col(column).cast("double")
    q = F.percentile(value, list(probs))
    return counts.agg(
        q[0].alias("lower"),
        q[1].alias("median"),
        q[2].alias("upper"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("sd"),
    )


def approx_activity_profile(
    counts: DataFrame, column: str = "n", probs=(0.05, 0.5, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Like :func:`activity_profile` with Greenwald-Khanna sketches (rank error 1/accuracy)."""
    value = F.col(column).cast("double")
    q = F.percentile_approx(value, list(probs), accuracy)
    return counts.agg(
        q[0].cast("double").alias("lower"),
        q[1].cast("double").alias("median"),
        q[2].cast("double").alias("upper"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("sd"),
    )


def silverman_bandwidth(n: int, sd: float | None, iqr: float | None, first: float) -> float:
    """0.9 * min(sd, IQR / 1.34) * n^(-1/5), falling back to sd, |x1|, then 1."""
    spread = min(sd or 0.0, (iqr or 0.0) / 1.34)
    if not spread:
        spread = sd or abs(first) or 1.0
    return 0.9 * spread * n ** (-0.2)


def kernel_density(values: DataFrame, column: str = "x", points: int = 512) -> DataFrame:
    """Gaussian kernel density of ``column`` at ``points`` evenly spaced points.

    The grid runs from the minimum to the maximum inclusive.  Values are
    first collapsed to distinct values with weights, which are stored, and each distinct
    value adds its kernel to every grid point, so the work depends on the
    number of distinct values, not on the number of rows.
    """
    weighted = _value_counts(values, F.col(column).cast("double"))
    quart = F.percentile("v", [0.25, 0.75], F.col("w"))
    stats = weighted.agg(
        F.sum("w").alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        (F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("mean"),
        (quart[1] - quart[0]).alias("iqr"),
    ).first()
    n = stats["n"] or 0
    if n < 2:
        return _empty(values, DENSITY_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    squares = weighted.agg(F.sum(F.col("w") * F.pow(F.col("v") - F.lit(stats["mean"]), 2))).first()[0]
    sd = math.sqrt(squares / (n - 1)) if hi > lo else 0.0
    h = silverman_bandwidth(n, sd, stats["iqr"], lo)
    step = (hi - lo) / (points - 1)
    grid_x = F.when(F.col("i") == F.lit(points), F.lit(hi)).otherwise(
        F.lit(lo) + (F.col("i") - 1).cast("double") * F.lit(step)
    )
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    contributions = (
        weighted.select("v", "w", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("i"))
        .withColumn("g", grid_x)
        .select(
            "i",
            (F.col("w") * F.exp(F.lit(-0.5) * F.pow((F.col("g") - F.col("v")) / F.lit(h), 2))).alias("k"),
        )
        .groupBy("i")
        .agg(F.sum("k").alias("k"))
    )
    grid = values.sparkSession.range(1, points + 1).select(F.col("id").cast("int").alias("i"))
    return grid.join(contributions, "i", "left").select(
        "i",
        grid_x.alias("x"),
        (F.coalesce("k", F.lit(0.0)) * F.lit(norm)).alias("density"),
    )


def most_active(counts: DataFrame, keys: list[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest n, ties to the smallest keys."""
    return counts.orderBy(F.col("n").desc(), *[F.col(c).asc() for c in keys]).limit(k)


def least_active(counts: DataFrame, keys: list[str], k: int = 10) -> DataFrame:
    """The last ``k`` rows of the order (n desc, keys asc): among ties the largest keys."""
    return counts.orderBy(F.col("n").asc(), *[F.col(c).desc() for c in keys]).limit(k)


def rare_key_count(df: DataFrame, key: str, times: int = 1) -> DataFrame:
    """Number of distinct ``key`` values with exactly ``times`` rows."""
    counts = activity_counts(df, key)
    return counts.agg(F.count_if(F.col("n") == F.lit(times)).cast("bigint").alias("n_keys"))


def entity_means(df: DataFrame, key: str, min_count: int = 1) -> DataFrame:
    """Per key: row count n and mean rating, keeping keys with at least ``min_count`` rows."""
    means = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )
    return means.where(F.col("n") >= F.lit(min_count))


def log10_counts(counts: DataFrame) -> DataFrame:
    return counts.select(F.log10(F.col("n").cast("double")).alias("x"))
