"""The rating log over time: which rating was current when, and what was known before each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.ratings import is_valid_rating_row
from ratewise.operators.cleaning import KEY, LOG_COLUMNS
from ratewise.session import materialize

#: Ratings of one user or item that one task goes through in order of time.
SLICE_ROWS = 1 << 20


def rating_versions(log: DataFrame) -> DataFrame:
    """Every rating that was ever current, with ``valid_to``: when the next one replaced it, or null.

    At any moment, a user's current rating of an item is the greatest in
    (ts, ingested_at, rating) of those ingested by then, so a row counts if it
    is greater than all that came before it.  A version holds from its
    ``ingested_at``, included, to ``valid_to``, excluded.  A key has few rows,
    so its versions are compared in one task.
    """
    valid = log.where(is_valid_rating_row(log.user_id, log.item_id, log.rating, log.ts))
    arrivals = valid.groupBy(*KEY, "ingested_at").agg(F.max(F.struct("ts", "ingested_at", "rating")).alias("version"))
    arrived = Window.partitionBy(*KEY).orderBy("ingested_at")
    so_far = F.max("version").over(arrived.rowsBetween(Window.unboundedPreceding, -1))
    current = arrivals.withColumn("so_far", so_far).where("so_far is null or version > so_far")
    replaced = F.lead("ingested_at").over(arrived).alias("valid_to")
    return current.select(*KEY, "version.rating", "version.ts", "ingested_at", replaced).select(*LOG_COLUMNS, "valid_to")


def ratings_at(versions: DataFrame, moment: str) -> DataFrame:
    """The ratings that were current at a moment (an ISO timestamp), restored from their versions."""
    at = F.lit(moment).cast("timestamp")
    held = (F.col("ingested_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(held).select(*LOG_COLUMNS)


def _time_cuts(ratings: DataFrame, key: str, most_rows: int) -> DataFrame:
    """``key, _cuts`` for keys with over ``most_rows`` ratings: times that cut them into slices of about that size at most."""
    popular = materialize(ratings.groupBy(key).count().where(F.col("count") > most_rows), "popular-keys")
    slices = (popular.agg(F.max("count")).first()[0] or 0) // most_rows + 2
    cuts = F.percentile_approx("ts", [i / slices for i in range(1, slices)])
    return materialize(ratings.join(F.broadcast(popular), key).groupBy(key).agg(cuts.alias("_cuts")), "time-cuts")


def _with_earlier(rows: DataFrame, ratings: DataFrame, key: str, name: str, most_rows: int) -> DataFrame:
    """Add the number and mean rating of the key's ``ratings`` at a smaller ``ts`` to ``rows``, the same with more columns.

    All rows travel once.  Those of a key with very many ratings are cut into
    slices of time, so that no task has to go through all of them; what came
    before a slice is added on top.  Only such keys, at most one for every
    ``most_rows`` ratings, are sent to all tasks.  Ratings are multiples of one
    half, so all sums are exact.
    """
    cuts = F.broadcast(_time_cuts(ratings, key, most_rows))
    piece = F.coalesce(F.array_size(F.filter("_cuts", lambda cut: cut < F.col("ts"))), F.lit(0)).alias("_slice")
    sliced = rows.join(cuts, key, "left").select(*rows.columns, piece)
    n, total = F.count(F.lit(1)), F.sum("rating")
    sizes = ratings.join(cuts, key).groupBy(key, piece).agg(n.alias("n"), total.alias("total"))
    slices_before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(key, "_slice", *[F.sum(c).over(slices_before).alias(f"_{c}_before") for c in ("n", "total")])
    earlier = Window.partitionBy(key, "_slice").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    summed = sliced.withColumns({"_n": n.over(earlier), "_total": total.over(earlier)}).join(F.broadcast(before), [key, "_slice"], "left")
    n, total = (F.coalesce(f"_{c}", F.lit(0)) + F.coalesce(f"_{c}_before", F.lit(0)) for c in ("n", "total"))
    return summed.select(*rows.columns, n.alias(f"{name}_n"), F.when(n > 0, total / n).alias(f"{name}_mean"))


def ratings_with_history(ratings: DataFrame, most_rows: int = SLICE_ROWS) -> DataFrame:
    """Each current rating beside the number and mean of its user's and its item's earlier ratings.

    Only ratings with a smaller ``ts`` count, so no row sees itself, its
    equals in time or anything later.  Without earlier ratings the number is
    0 and the mean null.  One task goes through about ``most_rows`` ratings of a
    user or item at most.
    """
    ratings = ratings.select(*KEY, "rating", "ts")
    by_user = _with_earlier(ratings, ratings, "user_id", "user", most_rows)
    return _with_earlier(by_user, ratings, "item_id", "item", most_rows)
