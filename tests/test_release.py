"""Stored copies of the ratings are gone once a job no longer reads them."""

import os
from ratewise.session import StageTables, checkpoint_root, materialize


def _stored(spark) -> set[str]:
    folder = checkpoint_root(spark).removeprefix("file:")
    return set(os.listdir(folder))


def test_tables_go_with_their_last_reader(spark):
    other = materialize(spark.range(3), "made-before")
    with StageTables(spark) as stages:
        shared, own = materialize(spark.range(5), "shared"), materialize(spark.range(7), "own")
        materialize(spark.range(9), "unread")
        first = stages.reading("first", shared.join(own, "id"))
        second = stages.reading("second", shared.selectExpr("sum(id) total"))
        late = stages.reading("late", materialize(spark.range(2), "kept").where("id > 0"))
        assert first.count() == 5
        stages.finished("first")
        names = lambda: {name.split("-")[0] for name in _stored(spark)}
        assert {"shared", "unread"} <= names() and "own" not in names()
        assert second.first()["total"] == 10
        stages.finished("second")
        assert "shared" not in names()
    assert "unread" not in names() and late.count() == 1 and other.count() == 3
    report = {row["table_name"].split("-")[0]: (row["jobs"], row["released"]) for row in stages.report().collect()}
    assert report == {
        "shared": (["first", "second"], True), "own": (["first"], True), "unread": ([], True), "kept": (["late"], False)
    }
    stages.finished("late")
    assert "kept" not in names()
