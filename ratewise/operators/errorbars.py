"""Error bars for the RMSE, the tuning curve and the chosen penalty, by resampling held-out rows.

Held-out rows are dealt to a fixed number of groups by a hash, and one
aggregate keeps each group's squared errors under every penalty.  Resamples
draw groups instead of rows.  While groups outnumber rows nearly every row is
a group of its own; beyond that the spread of the mean stays the same, since
rows meet in a group by chance.  So the rows are read once, and a resample
costs the same however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.effects import mean_rating
from ratewise.operators.evaluation import DEFAULT_GRID, ModelSpec, split_parts, with_fits

#: Groups of held-out rows; their sums for 41 penalties take 22 MB.
GROUPS = 1 << 16

#: Resamples; with 4,000 a share of them is known to 0.8 percentage points (standard error).
RESAMPLES = 4000

#: Resamples that a task multiplies out at a time.
_STEP = 50

#: Ends of the interval that holds 95% of the resamples.
_ENDS = (0.025, 0.975)


def _group_sums(train: DataFrame, held_out: DataFrame, lams: list[float]) -> np.ndarray:
    """A row per group: its rows, and its sum of squared errors for each of ``lams`` (NaN if one is unscored)."""
    _, mu = mean_rating(train)
    if mu is None:
        return np.zeros((0, len(lams) + 1))
    scored, predictions = with_fits(train, held_out, [ModelSpec("item_user", lam) for lam in lams], mu)
    errors = [F.coalesce(F.pow(F.col("rating") - p, 2), F.lit(float("nan"))) for p in predictions]
    group = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(GROUPS)).alias("group")
    sums = scored.groupBy(group).agg(
        F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(e).alias(f"e{i}") for i, e in enumerate(errors)]
    )
    return sums.orderBy("group").drop("group").toPandas().to_numpy(float)


def _resampled(spark, sums: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """A row per resample: the RMSE for each penalty."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _STEP):
                drawn = [
                    np.bincount(np.random.default_rng([seed, number]).integers(0, len(sums), len(sums)), minlength=len(sums))
                    for number in batch["id"].iloc[start : start + _STEP]
                ]
                totals = np.array(drawn, float) @ sums
                yield pd.DataFrame({"errors": list(np.sqrt(totals[:, 1:] / totals[:, :1]))})

    return np.stack(spark.range(resamples).mapInPandas(draw, "errors array<double>").toPandas()["errors"].to_numpy())


def error_bars(
    train: DataFrame, held_out: DataFrame, lams: list[float], resamples: int = RESAMPLES, seed: int = 1
) -> list[tuple[float, float | None, float | None, float | None, float | None]]:
    """``lam, rmse, low, high, share_best`` for models fitted on ``train``, which is never resampled.

    ``low`` and ``high`` hold 95% of the resamples between them, and
    ``share_best`` is the share in which the penalty has the lowest error of
    all ``lams``, the smallest one among ties.  All are null without rows, or
    if a row's item or user is unknown.
    """
    lams = sorted(lams)
    sums = _group_sums(train, held_out, lams)
    if not len(sums) or np.isnan(sums).any():
        return [(lam, None, None, None, None) for lam in lams]
    totals = sums.sum(axis=0)
    drawn = _resampled(train.sparkSession, sums, resamples, seed)
    low, high = np.quantile(drawn, _ENDS, axis=0, method="inverted_cdf")
    best = np.bincount(drawn.argmin(axis=1), minlength=len(lams)) / resamples
    rmse = np.sqrt(totals[1:] / totals[0])
    return [tuple(float(x) for x in row) for row in zip(lams, rmse, low, high, best)]


def rmse_error_bars(split: DataFrame, grid: list[float] | None = None) -> DataFrame:
    """``split, lam, rmse, low, high, share_best``: the test curve, and the validation error at its best penalty."""
    parts = split_parts(split)
    curve = error_bars(parts["train"], parts["test"], DEFAULT_GRID if grid is None else grid)
    rows = [("test", *point) for point in curve]
    scored = [(rmse, lam) for lam, rmse, *_ in curve if rmse is not None]
    if scored:
        ((lam, *bars, _),) = error_bars(parts["dev"], parts["validation"], [min(scored)[1]])
        rows.append(("validation", lam, *bars, None))
    else:
        rows.append(("validation", None, None, None, None, None))
    return split.sparkSession.createDataFrame(
        rows, "split string, lam double, rmse double, low double, high double, share_best double"
    )
