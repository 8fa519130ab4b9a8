"""The joint fit against an exact solve of its normal equations."""

import numpy as np
import pytest

from ratewise.operators.cleaning import current_ratings
from ratewise.operators.joint import fit_joint_effects, joint_effects_table
from ratewise.sources.tables import rating_log
from tests.conftest import data_dir


def _exact(rows, lam):
    """Minimiser of sum (r - mu - b_i - b_u)^2 + lam (|b_i|^2 + |b_u|^2), by a dense solve."""
    users = sorted({u for u, _, _ in rows})
    items = sorted({i for _, i, _ in rows})
    ui = {u: k for k, u in enumerate(users)}
    ii = {i: k for k, i in enumerate(items)}
    mu = sum(r for _, _, r in rows) / len(rows)
    size = len(items) + len(users)
    system = np.eye(size) * lam
    rhs = np.zeros(size)
    for u, i, r in rows:
        a, b = ii[i], len(items) + ui[u]
        system[a, a] += 1
        system[b, b] += 1
        system[a, b] += 1
        system[b, a] += 1
        rhs[a] += r - mu
        rhs[b] += r - mu
    x = np.linalg.solve(system, rhs)
    return mu, dict(zip(items, x[: len(items)])), dict(zip(users, x[len(items):]))


def test_small_table(spark):
    rows = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 4.5), (3, 40, 5.0), (4, 20, 0.5)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    mu, items, users = fit_joint_effects(df, lam=3.0)
    want_mu, want_items, want_users = _exact(rows, 3.0)
    assert mu == pytest.approx(want_mu)
    assert {r["item_id"]: r["b_i"] for r in items.collect()} == pytest.approx(want_items, abs=1e-6)
    assert {r["user_id"]: r["b_u"] for r in users.collect()} == pytest.approx(want_users, abs=1e-6)


def test_stored_ratings(spark):
    ratings = current_ratings(rating_log(spark, data_dir("sf0.001")))
    rows = [(r["user_id"], r["item_id"], r["rating"]) for r in ratings.select("user_id", "item_id", "rating").collect()]
    _, want_items, want_users = _exact(rows, 3.0)
    table = joint_effects_table(ratings, lam=3.0).collect()
    worst = 0.0
    for r in table:
        want = want_items[r["id"]] if r["kind"] == "item" else want_users[r["id"]]
        worst = max(worst, abs(r["effect"] - want))
    assert len(table) == len(want_items) + len(want_users)
    assert worst < 1e-5


def test_groups_of_users_that_rate_no_common_items(spark):
    """Levels within each group settle in a few steps, though nothing but the penalty holds them."""
    rows = [
        (100 * group + user, 100 * group + item, (user * 7 + item * 3 + user * item) % 5 / 2 + 0.5 + group)
        for group in range(3) for user in range(60) for item in range(40)
    ]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    _, items, users = fit_joint_effects(df, lam=3.0, max_sweeps=30)
    _, want_items, want_users = _exact(rows, 3.0)
    assert {r["item_id"]: r["b_i"] for r in items.collect()} == pytest.approx(want_items, abs=1e-6)
    assert {r["user_id"]: r["b_u"] for r in users.collect()} == pytest.approx(want_users, abs=1e-6)
