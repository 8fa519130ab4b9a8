"""Back-test of the effects model: every year is predicted from the years before it.

The models of all years are fitted together.  One aggregate per item and one
per user hold a sum for each year to predict, so the ratings are read a
fixed number of times, however many years there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.drift import latest_drifts
from ratewise.session import materialize

_SECONDS_PER_DAY = 86_400


def utc_year(seconds: Column) -> Column:
    """Calendar year in UTC, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int")))


def yearly_backtest(ratings: DataFrame, lam: float = 3.0, drift: bool = False) -> DataFrame:
    """A row per year with ratings in it and before it, scored by a model of the earlier ratings only.

    Returns ``year, n_train, n, n_cold, rmse, rmse_mean``: rows fitted on,
    rows scored, scored rows whose item or user is new, and the error of the
    model and of the plain mean.  A new item or user has no effect.  With
    ``drift`` there is also ``rmse_drift``: the error once each item's latest
    earlier drift is added.
    """
    rows = materialize(ratings.select("user_id", "item_id", "rating", utc_year(F.col("ts")).alias("year")))
    totals = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")).orderBy("year").collect()
    fits, n, stars = {}, 0, 0.0  # year: rows before it and their mean
    for total in totals:
        if n:
            fits[total["year"]] = (n, stars / n)
        n, stars = n + total["n"], stars + total["stars"]
    if not fits:
        return rows.sparkSession.createDataFrame(
            [], "year int, n_train long, n long, n_cold long, rmse double, rmse_mean double" + ", rmse_drift double" * drift
        )

    def effects(of: DataFrame, key: str, explained) -> DataFrame:
        """Per ``key``, a column per year: the shrunk effect in the rows before it, null without any."""
        columns = []
        for year, (_, mean) in fits.items():
            earlier = F.col("year") < year
            residuals = F.sum(F.when(earlier, F.col("rating") - mean - explained(year)))
            columns.append((residuals / F.nullif(F.count_if(earlier) + F.lit(lam), F.lit(0.0))).alias(f"effect_{year}"))
        return of.groupBy(key).agg(*columns)

    def by_year(wide: DataFrame, key: str, name: str) -> DataFrame:
        one_each = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"effect_{y}").alias(name)) for y in fits])
        return wide.select(key, F.inline(one_each)).where(F.col(name).isNotNull())

    items = materialize(effects(rows, "item_id", lambda year: F.lit(0.0)))
    users = materialize(effects(rows.join(items, "item_id"), "user_id", lambda year: F.col(f"effect_{year}")))
    scored = (
        rows.where(F.col("year") > totals[0]["year"])
        .join(by_year(items, "item_id", "b_i"), ["item_id", "year"], "left")
        .join(by_year(users, "user_id", "b_u"), ["user_id", "year"], "left")
    )
    n_train, mean = (F.create_map(*[F.lit(v) for y, fit in fits.items() for v in (y, fit[i])])[F.col("year")] for i in (0, 1))
    error = F.col("rating") - mean
    left_over = error - F.coalesce("b_i", F.lit(0.0)) - F.coalesce("b_u", F.lit(0.0))
    errors = {"rmse": left_over, "rmse_mean": error}
    if drift:
        scored = scored.join(latest_drifts(rows, list(fits), lam), ["item_id", "year"], "left")
        latest = F.col("last_total") - (mean + F.col("b_i")) * F.col("last_n")
        errors["rmse_drift"] = left_over - F.coalesce(latest, F.lit(0.0))
    return scored.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("b_i").isNull() | F.col("b_u").isNull()).alias("n_cold"),
        *[F.sqrt(F.avg(e * e)).alias(name) for name, e in errors.items()],
    ).select("year", n_train.cast("long").alias("n_train"), "n", "n_cold", *errors)
