"""Drifts against a dense solve per item, and the back-test against drifts fitted on each shorter history."""

import datetime as dt
import random

import numpy as np
import pytest

from ratewise.operators.backtest import yearly_backtest
from ratewise.operators.drift import item_effect_drift

LAM = 3.0


def plain_drift(rows):
    """``(item, year): (n, b_i, drift)`` by solving each item's normal equations."""
    mu = np.mean([rating for *_, rating in rows])
    out = {}
    for item in {row[1] for row in rows}:
        own = [(year, rating) for _, i, year, rating in rows if i == item]
        b_i = sum(rating - mu for _, rating in own) / (len(own) + LAM)
        years = sorted({year for year, _ in own})
        steps = np.diff(np.eye(len(years)), axis=0)
        n = np.array([sum(y == year for y, _ in own) for year in years])
        rest = np.array([sum(rating - mu - b_i for y, rating in own if y == year) for year in years])
        drift = np.linalg.solve(np.diag(n + LAM) + LAM * steps.T @ steps, rest)
        out |= {(item, year): (int(c), b_i, d) for year, c, d in zip(years, n, drift)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    pairs = draw.sample([(user, item) for user in range(40) for item in range(12)], 250) + [(1, 99)]
    return [(u, i, draw.choice([1970, 2015, 2016, 2018, 2019]), draw.randrange(1, 11) / 2) for u, i in pairs]


def test_equals_a_dense_solve(spark, rows):
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, year int, rating double")
    found = {(r["item_id"], r["year"]): (r["n"], r["b_i"], r["drift"]) for r in item_effect_drift(ratings, LAM).collect()}
    expected = plain_drift(rows)
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key], abs=1e-9) for key in expected)
    n, b_i, drift = next(value for key, value in found.items() if key[0] == 99)
    assert drift == pytest.approx(LAM * b_i / (n + LAM))


def test_backtest_adds_the_latest_earlier_drift(spark, rows):
    seconds = lambda year: int(dt.datetime(year, 7, 1, tzinfo=dt.timezone.utc).timestamp())
    log = spark.createDataFrame([(u, i, r, seconds(y)) for u, i, y, r in rows], "user_id long, item_id long, rating double, ts long")
    found = {r["year"]: r for r in yearly_backtest(log, LAM, drift=True).collect()}
    assert found.keys() == {2015, 2016, 2018, 2019}
    for year in found:
        past = [row for row in rows if row[2] < year]
        mu, drifts = np.mean([row[3] for row in past]), plain_drift(past)
        latest = {item: (b_i, drift) for (item, _), (_, b_i, drift) in sorted(drifts.items())}
        users = {}
        for user, item, _, rating in past:
            users.setdefault(user, []).append(rating - mu - latest[item][0])
        errors = [
            rating - mu - sum(latest.get(item, (0, 0))) - sum(users.get(user, [])) / (len(users.get(user, [])) + LAM)
            for user, item, y, rating in rows if y == year
        ]
        assert found[year]["rmse_drift"] == pytest.approx(np.sqrt(np.mean(np.square(errors))))
