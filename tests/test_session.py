"""Stage tables are removed once released, and nothing else is."""

from pathlib import Path

from ratewise.operators.joint import fit_joint_effects
from ratewise.session import checkpoint_root, materialize, release


def _folders(spark):
    return set(Path(checkpoint_root(spark).removeprefix("file:")).iterdir())


def test_release_removes_only_stored_stage_tables(spark, tmp_folder):
    before = _folders(spark)
    table = materialize(spark.range(3), "kept-briefly")
    assert table.count() == 3 and len(_folders(spark) - before) == 1
    spark.range(2).write.parquet(f"{tmp_folder}/other")
    other = spark.read.parquet(f"{tmp_folder}/other")
    release(table, other, table)
    assert _folders(spark) == before and other.count() == 2


def test_sweeps_leave_no_tables_behind(spark):
    ratings = spark.createDataFrame([(u, i, (u * i) % 5 + 1.0) for u in range(6) for i in range(u + 1)], "user_id long, item_id long, rating double")
    before = _folders(spark)
    fit_joint_effects(ratings)
    assert len(_folders(spark) - before) == 3  # the ratings and the last sweep's two effect tables
