"""Joins with a table of items, where one item has most of the ratings."""

import pytest
from pyspark.sql import functions as F

from ratewise.operators.effects import fit_effects
from ratewise.operators.splitting import repair_holdout


@pytest.fixture
def plain_joins(spark):
    """Joins as they run on tables too large to send around."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_ratings_of_one_item_are_scored_by_many_tasks(spark, plain_joins):
    ratings = spark.range(1000).select(F.col("id").alias("user_id"), F.lit(7).cast("long").alias("item_id"), F.lit(4.0).alias("rating"))
    scored = fit_effects(ratings, ("item",)).transform(ratings)
    per_task = [row["count"] for row in scored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1000
    assert max(per_task) < 500


def test_pairs_without_a_fit_stay_unscored(spark, plain_joins):
    ratings = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0)], "user_id long, item_id long, rating double")
    pairs = spark.createDataFrame([(1, 1), (1, 1), (2, 3), (3, 1), (None, 2), (2, None)], "user_id long, item_id long")
    scored = fit_effects(ratings).transform(pairs).collect()
    assert len(scored) == 6
    assert [(row["user_id"], row["item_id"]) for row in scored if row["prediction"] is not None] == [(1, 1), (1, 1)]


def test_held_out_ratings_of_one_item_are_judged_by_many_tasks(spark, plain_joins):
    split = spark.range(1000).select(
        F.col("id").alias("user_id"), F.lit(7).cast("long").alias("item_id"), F.lit(4.0).alias("rating"), F.lit(1).alias("ts"),
        (F.col("id") % 2 == 0).alias("is_holdout"),
    )
    repaired = repair_holdout(split)
    assert "SortMergeJoin [item_id" not in repaired._jdf.queryExecution().executedPlan().toString()  # all of an item in one task
    assert repaired.where("was_repaired").count() == 500
