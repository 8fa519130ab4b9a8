"""Hand-checked values on a four-user, four-item table."""

import math

import pytest
from pyspark.sql import functions as F

from ratewise.operators.effects import fit_effects, rank_items
from ratewise.operators.profiling import activity_counts, activity_profile, least_active, most_active, rare_key_count
from ratewise.operators.splitting import quantile_cut_points, stratified_split

TRAIN = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0),
    (2, 10, 4.0), (2, 20, 2.0),
    (3, 10, 4.5), (3, 40, 5.0),
    (4, 20, 0.5),
]
TEST = [(2, 30, 3.5), (3, 20, 3.0), (4, 10, 2.5)]
TAGS = [(10, "Drama|Comedy"), (20, "Drama"), (30, "Comedy|Noir"), (40, "Noir")]


@pytest.fixture
def train(spark):
    return spark.createDataFrame(TRAIN, "user_id bigint, item_id bigint, rating double").withColumn("ts", F.lit(1).cast("bigint"))


@pytest.fixture
def test_rows(spark):
    return spark.createDataFrame(TEST, "user_id bigint, item_id bigint, rating double")


@pytest.fixture
def items(spark):
    return spark.createDataFrame([(i, f"title {i}", g) for i, g in TAGS], "item_id bigint, title string, genres string")


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize(
    "lam,b_i,b_u",
    [
        (0.0, {10: 1, 20: -5 / 3, 30: 1 / 2, 40: 3 / 2}, {1: 5 / 9, 2: -1 / 6, 3: 0, 4: -4 / 3}),
        (3.0, {10: 1 / 2, 20: -5 / 6, 30: 1 / 8, 40: 3 / 8}, {1: 41 / 144, 2: -2 / 15, 3: 13 / 40, 4: -13 / 24}),
    ],
)
def test_effects(train, lam, b_i, b_u):
    model = fit_effects(train, ("item", "user"), lam)
    assert model.mu == pytest.approx(3.5)
    got_i = _as_dict(model.items, "item_id", "b_i")
    got_u = _as_dict(model.users, "user_id", "b_u")
    assert got_i == pytest.approx(b_i)
    assert got_u == pytest.approx(b_u)


def test_prediction_is_not_clipped(spark, train):
    pair = spark.createDataFrame([(1, 40)], "user_id bigint, item_id bigint")
    p0 = fit_effects(train, ("item", "user"), 0.0).transform(pair).first()["prediction"]
    p3 = fit_effects(train, ("item", "user"), 3.0).transform(pair).first()["prediction"]
    assert p0 == pytest.approx(5.555556, abs=1e-6)
    assert p3 == pytest.approx(4.159722, abs=1e-6)


def test_best_item_depends_on_shrinkage(train, items):
    raw = rank_items(fit_effects(train, ("item",), 0.0).items, items, k=1).first()
    shrunk = rank_items(fit_effects(train, ("item",), 3.0).items, items, k=1).first()
    assert raw["item_id"] == 40 and raw["n"] == 1
    assert shrunk["item_id"] == 10 and shrunk["n"] == 3


def test_strata_and_draws(train):
    assert quantile_cut_points(train) == [0.5, 2.75, 4.0, 4.625, 5.0]
    split = stratified_split(train, fraction=0.1, seed=1)
    sizes = _as_dict(split.groupBy("stratum").count(), "stratum", "count")
    assert sorted(sizes.values()) == [1, 2, 2, 3]
    held = _as_dict(split.where("is_holdout").groupBy("stratum").count(), "stratum", "count")
    assert held == {s: 1 for s in sizes}


def test_user_activity(train):
    profile = activity_profile(activity_counts(train, "user_id")).first()
    assert profile["lower"] == pytest.approx(1.15)
    assert profile["median"] == pytest.approx(2.0)
    assert profile["upper"] == pytest.approx(2.85)
    assert profile["sd"] == pytest.approx(0.816497, abs=1e-6)


def test_ties_and_rare_items(train):
    counts = activity_counts(train, "item_id")
    assert most_active(counts, ["item_id"], k=1).first()["item_id"] == 10
    assert least_active(counts, ["item_id"], k=1).first()["item_id"] == 40
    assert rare_key_count(train, "item_id").first()["n_keys"] == 2
