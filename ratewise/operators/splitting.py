"""Reproducible stratified holdout splits in which every held-out key is known.

Stratified split
    The label is cut at its distinct 0/25/50/75/100% quantiles into at most
    four right-closed strata.  In a stratum of n rows exactly ceil(p * n)
    rows are held out: those first in the order (md5 hex of
    'seed:user_id:item_id', user_id, item_id).  The order is a pure
    function of the row, so the split ignores partitioning and row order.

    A window over each stratum would push all rows through four tasks.
    Instead the last row to hold out is searched for: rows are counted by
    the next three hex digits of their hash, and the bucket that holds the
    cut is counted again by three more, until it is small enough to sort.
    All rows up to that one are then held out, in one narrow pass.

Repair
    Held-out rows whose user or item has no kept row are returned to the
    kept side, judged once against the kept rows from before the repair.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ratewise.operators.lookup import look_up
from ratewise.operators.positions import with_running_total
from ratewise.session import materialize, release

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Hex digits of the hash by which rows are counted at a time, and rows that one task sorts at the cut.
_HASH_DIGITS = 32
_DIGITS = 3
_SORTED_ROWS = 100_000


def _ranked_levels(df: DataFrame, label: str) -> DataFrame:
    """``label, n, n_valued, up_to``: rows per label value, and how many rows have that value or a smaller one."""
    levels = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.count(label).alias("n_valued"))
    return with_running_total(levels, "n_valued", label, "up_to")


def _cut_points(ranked: DataFrame, label: str, probs) -> list[float]:
    total = ranked.agg(F.max("up_to")).first()[0]
    if not total:
        return []
    places = [(total - 1) * p for p in probs]
    around = sorted({f(place) for place in places for f in (math.floor, math.ceil)})
    found = ranked.agg(*[F.min(F.when(F.col("up_to") > i, F.col(label))).cast("double") for i in around]).first()
    value = dict(zip(around, found))
    cuts = set()
    for place in places:
        low, high = value[math.floor(place)], value[math.ceil(place)]
        cuts.add(low + (place - math.floor(place)) * (high - low))
    return sorted(cuts)


def quantile_cut_points(df: DataFrame, label: str = "rating", probs=QUARTILES) -> list[float]:
    """Distinct linearly interpolated quantiles of ``label``, ascending; nulls don't count."""
    return _cut_points(_ranked_levels(df, label), label, probs)


def cuts_and_sizes(df: DataFrame, label: str, probs=QUARTILES) -> tuple[list[float], dict[int, int]]:
    """Cut points and rows per stratum, both from the rows per label value."""
    ranked = _ranked_levels(df, label)
    cuts = _cut_points(ranked, label, probs)
    sizes = ranked.groupBy(stratum_column(F.col(label), cuts).alias("stratum")).agg(F.sum("n").alias("n")).collect()
    return cuts, {r["stratum"]: r["n"] for r in sizes}


def stratum_column(label: Column, cuts: list[float]) -> Column:
    """Stratum j (from 1) for (c[j-1], c[j]]; the minimum belongs to stratum 1."""
    if len(cuts) <= 2:
        return F.lit(1)
    expr = F.when(label <= F.lit(cuts[1]), F.lit(1))
    for j in range(2, len(cuts) - 1):
        expr = expr.when(label <= F.lit(cuts[j]), F.lit(j))
    return expr.otherwise(F.lit(len(cuts) - 1))


def holdout_size(n: int, fraction: float) -> int:
    """ceil(fraction * n) computed exactly on the decimal value of ``fraction``."""
    frac = Fraction(str(fraction))
    return -((-n * frac.numerator) // frac.denominator)


def seeded_hash(seed: int, keys: list[str]) -> Column:
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def stratified_split(
    df: DataFrame,
    label: str = "rating",
    keys: tuple[str, ...] = ("user_id", "item_id"),
    fraction: float = 0.1,
    seed: int = 1,
    probs=QUARTILES,
) -> DataFrame:
    """Add ``stratum`` and ``is_holdout``: exactly ceil(fraction * n) per stratum.

    ``keys`` must identify a row.
    """
    cuts, sizes = cuts_and_sizes(df, label, probs)
    tagged = df.withColumn("stratum", stratum_column(F.col(label), cuts).cast("int")).withColumn(
        "_order", F.struct(seeded_hash(seed, list(keys)).alias("h"), *keys)
    )
    held = F.lit(False)
    for stratum, last in _last_held_out(tagged, {s: holdout_size(n, fraction) for s, n in sizes.items()}).items():
        cut = F.struct(F.lit(last["h"]).alias("h"), *[F.lit(last[k]).alias(k) for k in keys])
        held = held | ((F.col("stratum") == stratum) & (F.col("_order") <= cut))
    return tagged.withColumn("is_holdout", held).drop("_order")


def _last_held_out(tagged: DataFrame, need: dict[int, int]) -> dict[int, Row]:
    """Per stratum, the ``_order`` of the row in place ``need`` (from 1); strata that need none are left out."""
    left = {s: n for s, n in need.items() if n > 0}
    prefix = dict.fromkeys(left, "")
    if not left:
        return {}
    rows = tagged
    while True:
        digits = min(len(next(iter(prefix.values()))) + _DIGITS, _HASH_DIGITS)
        buckets = rows.groupBy("stratum", F.substring("_order.h", 1, digits).alias("bucket")).count()
        largest = 0
        for stratum, bucket, count in sorted(map(tuple, buckets.collect())):
            if stratum not in left or len(prefix[stratum]) == digits:
                continue  # the cut lies before this bucket
            if count < left[stratum]:
                left[stratum] -= count
            else:
                prefix[stratum], largest = bucket, max(largest, count)
        rows = tagged.where(
            reduce(or_, [(F.col("stratum") == s) & F.col("_order.h").startswith(p) for s, p in prefix.items()])
        )
        if largest <= _SORTED_ROWS or digits == _HASH_DIGITS:
            break
    place = F.row_number().over(Window.partitionBy("stratum").orderBy("_order"))
    last = reduce(or_, [(F.col("stratum") == s) & (F.col("place") == n) for s, n in left.items()])
    found = rows.select("stratum", "_order", place.alias("place")).where(last).collect()
    return {r["stratum"]: r["_order"] for r in found}


def key_coverage(split: DataFrame) -> DataFrame:
    """Held-out rows with ``user_seen`` and ``item_seen``: does a kept row share the key?

    Distinct kept users and items are partial aggregates; the held-out
    rows (a tenth of the data) meet them in two equi-joins, those of a
    popular item in many tasks.
    """
    kept = split.where(~F.col("is_holdout"))
    users = kept.select("user_id").distinct().withColumn("user_seen", F.lit(True))
    items = kept.select("item_id").distinct().withColumn("item_seen", F.lit(True))
    held = split.where(F.col("is_holdout"))
    joined = look_up(held, items, "item_id", "left").join(users, "user_id", "left")
    return joined.select(
        *held.columns,
        F.coalesce("user_seen", F.lit(False)).alias("user_seen"),
        F.coalesce("item_seen", F.lit(False)).alias("item_seen"),
    )


def covered_holdout(split: DataFrame) -> DataFrame:
    """Held-out rows whose user and item both occur among the kept rows."""
    cov = key_coverage(split)
    return cov.where(F.col("user_seen") & F.col("item_seen")).select("user_id", "item_id", "rating", "ts")


def cold_start_rows(split: DataFrame) -> DataFrame:
    """Held-out rows with an unseen user or item, labelled 'user', 'item' or 'both'."""
    cov = key_coverage(split)
    unseen = (
        F.when(~F.col("user_seen") & ~F.col("item_seen"), "both")
        .when(~F.col("user_seen"), "user")
        .otherwise("item")
    )
    return cov.where(~(F.col("user_seen") & F.col("item_seen"))).select(
        "user_id", "item_id", "rating", "ts", unseen.alias("unseen")
    )


def repair_holdout(split: DataFrame) -> DataFrame:
    """Return held-out rows of unseen keys to the kept side; adds ``was_repaired``."""
    cov = key_coverage(split)
    repaired = ~(F.col("user_seen") & F.col("item_seen"))
    held = cov.withColumn("was_repaired", repaired).withColumn("is_holdout", ~repaired).drop(
        "user_seen", "item_seen"
    )
    kept = split.where(~F.col("is_holdout")).withColumn("was_repaired", F.lit(False))
    return kept.unionByName(held.select(*kept.columns))


def three_way_split(ratings: DataFrame, fraction: float = 0.1, seed: int = 1, path: str | None = None) -> DataFrame:
    """Label every rating 'train', 'test' or 'validation' (about 81/9/10%).

    Outer split with ``seed`` and repair gives validation and dev; the inner
    split of dev with ``seed + 1`` (cut points recomputed) and repair gives
    test and train.  Every test key occurs in train and every validation
    key in dev.  Columns: user_id, item_id, rating, ts, split,
    repaired_outer, repaired_inner.  ``ratings`` are read several times, so
    pass a stored table.  The outer split is stored while the job runs and
    released at its end.  The result is stored partitioned by ``split``; a model job
    that reads only 'train' or 'test' scans only that folder, at ``path``
    when given (a new folder) and otherwise under the checkpoint folder.
    """
    base = ratings.select("user_id", "item_id", "rating", "ts")
    outer = materialize(repair_holdout(stratified_split(base, fraction=fraction, seed=seed)))
    validation = outer.where(F.col("is_holdout")).select(
        "user_id", "item_id", "rating", "ts",
        F.lit("validation").alias("split"),
        F.lit(False).alias("repaired_outer"),
        F.lit(False).alias("repaired_inner"),
    )
    dev = outer.where(~F.col("is_holdout")).select(
        "user_id", "item_id", "rating", "ts", F.col("was_repaired").alias("repaired_outer")
    )
    inner = repair_holdout(stratified_split(dev, fraction=fraction, seed=seed + 1))
    rest = inner.select(
        "user_id", "item_id", "rating", "ts",
        F.when(F.col("is_holdout"), "test").otherwise("train").alias("split"),
        "repaired_outer",
        F.col("was_repaired").alias("repaired_inner"),
    )
    split = materialize(validation.unionByName(rest), "three-way-split", partition_by="split", path=path)
    release(outer)
    return split


def split_report(split: DataFrame) -> DataFrame:
    """Rows per split and rows repaired by the outer and the inner split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("repaired_outer")).alias("n_repaired_outer"),
        F.count_if(F.col("repaired_inner")).alias("n_repaired_inner"),
    )
