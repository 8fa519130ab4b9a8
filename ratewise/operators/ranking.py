"""Top lists that leave out what a user has already rated.

In an additive model the order of items is the same for every user, so a
user's list needs no scores of all items: it is the order's first gaps
between the places of the items that the user has rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.effects import fit_effects
from ratewise.operators.evaluation import split_parts
from ratewise.operators.lookup import look_up
from ratewise.operators.positions import with_position


def first_unrated(users: DataFrame, rated: DataFrame, ranked: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` items of a common order that each user has not rated.

    ``users`` holds distinct ``user_id``, ``rated`` distinct ``user_id,
    item_id`` and ``ranked`` the items with their ``position``.  The n-th
    unrated item is at place n plus the number of rated items before it, so
    only k numbers per user are needed.  Returns ``user_id, rank`` and the
    columns of ``ranked``; fewer than ``k`` rows where a user has rated
    nearly everything.
    """
    by_place = Window.partitionBy("user_id").orderBy("position")
    passed = (
        look_up(rated, ranked.select("item_id", "position"), "item_id")
        .select("user_id", (F.col("position") - F.row_number().over(by_place)).alias("unrated_before"))
        .where(F.col("unrated_before") < k)
        .groupBy("user_id")
        .agg(*[F.count_if(F.col("unrated_before") < n).alias(f"before_{n}") for n in range(1, k + 1)])
    )
    places = F.array(*[F.coalesce(f"before_{n}", F.lit(0)) + n for n in range(1, k + 1)])
    listed = users.join(passed, "user_id", "left").select("user_id", F.posexplode(places).alias("place", "position"))
    return look_up(listed, ranked, "position").select("user_id", (F.col("place") + 1).alias("rank"), *ranked.columns)


def by_effect(items: DataFrame) -> DataFrame:
    """Items placed by effect, largest first; rounding keeps float noise from splitting a tie."""
    return with_position(items, F.round("b_i", 9).desc(), F.col("item_id").asc())


def top_unrated_items(split: DataFrame, catalogue: DataFrame, lam: float, k: int = 10) -> DataFrame:
    """What each user could watch next: ``user_id, rank, item_id, title, prediction``.

    The effects are fitted on the train and test rows of ``split`` at
    ``lam``; items rated in any part of it are left out.
    """
    model = fit_effects(split_parts(split)["dev"], ("item", "user"), lam)
    if model.mu is None:
        return split.sparkSession.createDataFrame([], "user_id long, rank int, item_id long, title string, prediction double")
    ranked = by_effect(model.items.select("item_id", "b_i")).join(catalogue.select("item_id", "title"), "item_id", "left")
    rated = split.select("user_id", "item_id")
    listed = first_unrated(rated.select("user_id").distinct(), rated, ranked, k)
    return listed.join(model.users, "user_id").select(
        "user_id", "rank", "item_id", "title", (F.lit(model.mu) + F.col("b_i") + F.col("b_u")).alias("prediction")
    )


def evaluate_top_lists(split: DataFrame, lam: float, k: int = 10, liked: float = 4.0) -> DataFrame:
    """Do lists made from the train rows hold the test items that their users rated ``liked`` or better?

    Compares lists by item effect at ``lam`` ('effects') with lists of the
    most rated items ('popular'), over the users with such a test row.
    Returns a row per method: ``method, n_users, n_listed, n_relevant,
    n_hits, precision, recall``.
    """
    parts = split_parts(split)
    relevant = parts["test"].where(F.col("rating") >= liked).select("user_id", "item_id")
    users = relevant.select("user_id").distinct()
    n_relevant = relevant.count()
    if not n_relevant:
        rows = [(method, 0, 0, 0, 0, None, None) for method in ("effects", "popular")]
        return split.sparkSession.createDataFrame(
            rows, "method string, n_users long, n_listed long, n_relevant long, n_hits long, precision double, recall double"
        )
    rated = parts["train"].select("user_id", "item_id").join(users, "user_id", "left_semi")
    items = fit_effects(parts["train"], ("item",), lam).items
    orders = {
        "effects": by_effect(items),
        "popular": with_position(items, F.col("n").desc(), F.col("item_id").asc()),
    }
    scores = []
    for method, ranked in orders.items():
        listed = first_unrated(users, rated, ranked.select("item_id", "position"), k)
        hits = listed.join(relevant.withColumn("hit", F.lit(True)), ["user_id", "item_id"], "left")
        scores.append(
            hits.agg(
                F.count_if(F.col("rank") == 1).alias("n_users"),
                F.count(F.lit(1)).alias("n_listed"),
                F.lit(n_relevant).cast("long").alias("n_relevant"),
                F.count("hit").alias("n_hits"),
            ).select(
                F.lit(method).alias("method"),
                "*",
                F.try_divide("n_hits", "n_listed").alias("precision"),
                F.try_divide("n_hits", "n_relevant").alias("recall"),
            )
        )
    return scores[0].unionByName(scores[1])
