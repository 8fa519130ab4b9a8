"""Item effects that drift over the years.

On top of its fixed effect every item has a drift per year.  Squared errors,
the size of the drifts and the steps between neighbouring years are weighed
against each other, which gives a banded linear system per item over the
years in which it was rated.  One sweep up and one down solve it from yearly
counts and sums alone, so a much rated item costs no more than another.

The right side is ``total - n * level`` with the level ``mu + b_i``.  Both
parts are solved apart, so one sweep up also holds the last drift of every
shorter history at any level; the back-test needs those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.effects import fit_effects

_UP = "array<struct<year:int,n:long,band:double,of_total:double,of_n:double,last_total:double,last_n:double>>"
_DOWN = "array<struct<year:int,n:long,of_total:double,of_n:double>>"


def _swept(rows: DataFrame, lam: float) -> DataFrame:
    """Per item, ``up``: its years in order, with the system solved up to each of them.

    ``last_total`` and ``last_n`` give the drift of a year as if it were the
    item's last one: ``last_total - level * last_n``.
    """
    years = rows.groupBy("item_id", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    ordered = years.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("year", "n", "total"))).alias("years"))
    penalty = F.lit(float(lam))

    def step(up: Column, own: Column) -> Column:
        before = F.get(up, F.size(up) - 1)
        carried = lambda name: penalty * F.coalesce(before[name], F.lit(0.0))
        last = own["n"] + penalty + F.when(F.size(up) > 0, penalty).otherwise(0.0) + carried("band")
        inner = last + F.when(own["year"] < F.element_at("years", -1)["year"], penalty).otherwise(0.0)
        total, n = own["total"] + carried("of_total"), own["n"] + carried("of_n")
        entry = F.struct(own["year"], own["n"], -penalty / inner, total / inner, n / inner, total / last, n / last)
        return F.concat(up, F.array(entry).cast(_UP))

    return ordered.select("item_id", F.aggregate("years", F.array().cast(_UP), step).alias("up"))


def item_effect_drift(rows: DataFrame, lam: float = 3.0) -> DataFrame:
    """``item_id, year, n, b_i, drift`` for every year in which an item was rated.

    ``rows`` holds ``item_id, year, rating``.  Neighbouring years are those
    that follow each other among an item's own, however far apart; ``lam``
    (above 0) weighs the drifts and their steps, and shrinks ``b_i``.
    """

    def back(down: Column, own: Column) -> Column:
        after = F.get(down, F.size(down) - 1)
        solved = [own[name] - own["band"] * F.coalesce(after[name], F.lit(0.0)) for name in ("of_total", "of_n")]
        return F.concat(down, F.array(F.struct(own["year"], own["n"], *solved)).cast(_DOWN))

    model = fit_effects(rows, ("item",), lam)
    if model.mu is None:
        return rows.sparkSession.createDataFrame([], "item_id long, year int, n long, b_i double, drift double")
    solved = _swept(rows, lam).select("item_id", F.inline(F.aggregate(F.reverse("up"), F.array().cast(_DOWN), back)))
    drift = F.col("of_total") - (F.lit(model.mu) + F.col("b_i")) * F.col("of_n")
    return solved.join(model.items.select("item_id", "b_i"), "item_id").select("item_id", "year", "n", "b_i", drift.alias("drift"))


def latest_drifts(rows: DataFrame, years: list[int], lam: float) -> DataFrame:
    """For each of ``years``, the last drift of every item rated before it, fitted on the earlier rows only.

    Returns ``item_id, year, last_total, last_n``; the drift is ``last_total -
    level * last_n`` at the level ``mu + b_i`` of the same rows.
    """
    following = F.lead("year").over(Window.partitionBy("item_id").orderBy("year"))  # a row per year of an item
    known = _swept(rows, lam).select("item_id", F.inline("up")).withColumn("following", following)
    covered = F.filter(
        F.array(*[F.lit(year) for year in years]),
        lambda year: (year > F.col("year")) & (F.col("following").isNull() | (year <= F.col("following"))),
    )
    return known.select("item_id", F.explode(covered).alias("year"), "last_total", "last_n")
