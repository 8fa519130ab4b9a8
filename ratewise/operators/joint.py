"""Item and user effects fitted jointly: the minimiser of the penalised squared error.

With ``r = rating - mu`` (mu the global mean, held fixed) the objective is::

    sum over ratings (r - b_i - b_u)^2  +  lam * (sum b_i^2 + sum b_u^2)

It is a strictly convex quadratic for lam > 0, so its minimiser is unique.
Given the item effects, the best user effects follow at once,
``b_u = sum(r - b_i) / (n_u + lam)``.  Put in, they leave linear equations for
the item effects alone, which conjugate gradients solve.  Unlike alternating
updates, they do not crawl when groups of users and items hardly overlap.

A step needs one pass over the ratings.  These are dealt into groups of whole
users once and stay where they are; only the current direction, one number per
item of a group, travels.  The smallest eigenvalue of the equations is at
least lam, so the length of what is left of the right side, divided by lam,
bounds the error of every effect.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.effects import mean_rating
from ratewise.operators.lookup import look_up
from ratewise.session import materialize, release

#: Ratings in one group of users, about; a task holds one group at a time.
GROUP_RATINGS = 1 << 19


class NotConverged(RuntimeError):
    pass


def _through_users(lam: float):
    """For one group of users: each item's sum, over its raters, of what the user effect takes up of ``p``."""

    def apply(rated: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("item_id")
        item = np.searchsorted(items["item_id"].to_numpy(), rated["item_id"].to_numpy())
        user = pd.factorize(rated["user_id"])[0]
        taken = np.bincount(user, items["p"].to_numpy()[item]) / (np.bincount(user) + lam)
        return pd.DataFrame({"item_id": items["item_id"], "taken": np.bincount(item, taken[user], len(items))})

    return apply


def _fit_items(ratings: DataFrame, lam: float, tol: float, max_sweeps: int) -> DataFrame:
    """``item_id, n, b_i`` of the joint minimiser; ``ratings`` has ``user_id, item_id, r``."""
    groups = ratings.count() // GROUP_RATINGS + 1
    group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int").alias("group")
    rated = ratings.select(group, "user_id", "item_id").repartition(groups, "group").sortWithinPartitions("group")
    rated = rated.persist(StorageLevel.DISK_ONLY)
    members = materialize(rated.select("group", "item_id").distinct(), "group-items")

    means = ratings.groupBy("user_id").agg((F.sum("r") / (F.count(F.lit(1)) + F.lit(lam))).alias("mean"))
    start = ratings.join(means, "user_id").groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("r") - F.col("mean")).alias("left"))
    # b_i so far, what is left of the right side, and the direction p of the next step
    state = start.select("item_id", "n", F.lit(0.0).alias("b_i"), "left", (F.col("left") / (F.col("n") + F.lit(lam))).alias("p"))
    state = stored = materialize(state, "item-effects")
    weight = F.sum(F.col("left") * F.col("left") / (F.col("n") + F.lit(lam))).alias("weight")
    size = F.sum(F.col("left") * F.col("left")).alias("size")
    now = state.agg(weight, size).first()
    for _ in range(max_sweeps):
        if sqrt(now["size"]) <= tol * lam:
            break
        directions = members.join(state.select("item_id", "p"), "item_id")
        taken = rated.groupBy("group").cogroup(directions.groupBy("group")).applyInPandas(_through_users(lam), "item_id long, taken double")
        image = (F.col("n") + F.lit(lam)) * F.col("p") - F.col("taken")
        state = materialize(
            state.join(taken.groupBy("item_id").agg(F.sum("taken").alias("taken")), "item_id").withColumn("image", image).drop("taken"), "item-effects"
        )
        release(stored)
        stored = state
        step = F.lit(now["weight"] / state.agg(F.sum(F.col("p") * F.col("image"))).first()[0])
        moved = state.select("item_id", "n", (F.col("b_i") + step * F.col("p")).alias("b_i"), (F.col("left") - step * F.col("image")).alias("left"), "p")
        before, now = now, moved.agg(weight, size).first()
        turn = F.col("left") / (F.col("n") + F.lit(lam)) + F.lit(now["weight"] / before["weight"]) * F.col("p")
        state = moved.withColumn("p", turn)
    else:
        raise NotConverged(f"no convergence within {max_sweeps} sweeps (error up to {sqrt(now['size']) / lam:g})")
    rated.unpersist()
    release(members)
    return state.select("item_id", "n", "b_i")


def fit_joint_effects(
    ratings: DataFrame, lam: float = 3.0, tol: float = 1e-7, max_sweeps: int = 2000
) -> tuple[float | None, DataFrame, DataFrame]:
    """Return ``(mu, items, users)``; items are (item_id, n, b_i), users (user_id, n, b_u).

    Raises :class:`NotConverged` if the error bound is not met within
    ``max_sweeps`` sweeps, rather than returning an inexact fit.
    """
    if lam <= 0:
        raise ValueError("lam must be positive for a unique minimiser")
    _, mu = mean_rating(ratings)
    spark = ratings.sparkSession
    if mu is None:
        empty_items = spark.createDataFrame([], "item_id bigint, n bigint, b_i double")
        empty_users = spark.createDataFrame([], "user_id bigint, n bigint, b_u double")
        return None, empty_items, empty_users
    residuals = materialize(ratings.select("user_id", "item_id", (F.col("rating") - F.lit(mu)).alias("r")))
    items = _fit_items(residuals, lam, tol, max_sweeps)
    users = look_up(residuals, items.select("item_id", "b_i"), "item_id").select("user_id", "r", "b_i").repartition("user_id")
    users = materialize(
        users.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n"), (F.sum(F.col("r") - F.col("b_i")) / (F.count(F.lit(1)) + F.lit(lam))).alias("b_u")
        ),
        "user-effects",
    )
    return mu, items, users


def joint_effects_table(ratings: DataFrame, lam: float = 3.0, tol: float = 1e-7) -> DataFrame:
    """Both effect tables as one: kind ('item' or 'user'), id, n, effect."""
    _, items, users = fit_joint_effects(ratings, lam=lam, tol=tol)
    return items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "n", F.col("b_i").alias("effect")).unionByName(
        users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n", F.col("b_u").alias("effect"))
    )
