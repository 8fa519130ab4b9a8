"""Approximate profiles stay within their stated error of the exact ones."""

import bisect

import pytest

from ratewise.operators.profiling import activity_counts
from ratewise.plans import profiles
from ratewise.plans.common import current
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dataset_summary(spark, folder):
    exact = profiles.dataset_summary_job(spark, data_dir(folder)).first()
    found = profiles.approx_dataset_summary_job(spark, data_dir(folder)).first()
    assert found["n_ratings"] == exact["n_ratings"]
    assert found["mean_rating"] == pytest.approx(exact["mean_rating"])
    assert found["n_users"] == pytest.approx(exact["n_users"], rel=0.05)
    assert found["n_items"] == pytest.approx(exact["n_items"], rel=0.05)


@pytest.mark.parametrize("key", ["user_id", "item_id"])
def test_activity_profile(spark, key):
    folder = data_dir("sf0.01")
    job, exact_job = {
        "user_id": (profiles.approx_user_activity_profile_job, profiles.user_activity_profile_job),
        "item_id": (profiles.approx_item_activity_profile_job, profiles.item_activity_profile_job),
    }[key]
    counts = sorted(row["n"] for row in activity_counts(current(spark, folder), key).collect())
    found, exact = job(spark, folder).first(), exact_job(spark, folder).first()
    for name, share in (("lower", 0.05), ("median", 0.5), ("upper", 0.95)):
        assert found[name] in counts
        first, last = bisect.bisect_left(counts, found[name]), bisect.bisect_right(counts, found[name])
        assert first - 0.01 * len(counts) - 1 <= share * len(counts) <= last + 0.01 * len(counts) + 1
    assert found["mean"] == pytest.approx(sum(counts) / len(counts))
    assert found["sd"] == pytest.approx(exact["sd"])
