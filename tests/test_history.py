"""Past states of the ratings equal the cleaned log of that time."""

import os

from pyspark.sql import functions as F

from ratewise.operators.cleaning import current_ratings
from ratewise.operators.history import rating_versions, ratings_at, ratings_with_history
from ratewise.session import checkpoint_root
from ratewise.sources.tables import rating_log
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_any_moment_can_be_restored(spark):
    log = rating_log(spark, data_dir("odd"))
    versions = rating_versions(log).cache()
    moments = log.selectExpr("explode(percentile_approx(ingested_at, array(0.1, 0.5, 0.9))) moment").collect()
    for (moment,) in moments:
        past = current_ratings(log.where(F.col("ingested_at") <= F.lit(moment)))
        assert _rows(ratings_at(versions, moment.isoformat())) == _rows(past)
    assert _rows(versions.where("valid_to is null").drop("valid_to")) == _rows(current_ratings(log))
    versions.unpersist()


def test_history_sees_only_smaller_times(spark):
    rows = [(1, 10, 4.0, 5), (1, 11, 2.0, 5), (1, 12, 3.0, 7), (2, 10, 1.0, 9), (3, 10, 5.0, 0)]
    found = ratings_with_history(spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long"))
    assert {(r[0], r[1]): tuple(r)[4:] for r in found.collect()} == {
        (1, 10): (0, None, 1, 5.0), (1, 11): (0, None, 0, None), (1, 12): (2, 3.0, 0, None),
        (2, 10): (0, None, 2, 4.5), (3, 10): (0, None, 0, None),
    }


def test_history_of_a_popular_item_is_cut_by_time(spark):
    ratings = spark.range(400).select(
        (F.col("id") % 90).alias("user_id"), F.when(F.col("id") < 300, 1).otherwise(F.col("id")).alias("item_id"),
        (F.col("id") % 10 / 2 + 0.5).alias("rating"), F.floor(F.col("id") * 7 % 300 / 3).alias("ts"),
    )
    stored = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    found = ratings_with_history(ratings, most_rows=20)
    new = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - stored
    assert all(spark.read.parquet(f"{checkpoint_root(spark)}/{name}").count() < 5 for name in new)  # no copy of the ratings
    rows = ratings.collect()
    for row in found.collect():
        for key in ("user", "item"):
            past = [r["rating"] for r in rows if r[f"{key}_id"] == row[f"{key}_id"] and r["ts"] < row["ts"]]
            assert (row[f"{key}_n"], row[f"{key}_mean"]) == (len(past), sum(past) / len(past) if past else None)
    assert found.count() == len(rows)
