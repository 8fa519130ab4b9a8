"""The three-way split is stored once per rating log and reused while the log is unchanged."""

import shutil
from pathlib import Path

from ratewise.plans.common import current, split_of
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _copy_table(source: str, target: Path, name: str) -> None:
    src = Path(source) / f"{name}.parquet"
    if src.is_dir():
        shutil.copytree(src, target / f"{name}.parquet")
    else:
        shutil.copy(src, target / f"{name}.parquet")


def test_split_is_reused_until_the_log_changes(spark, tmp_folder):
    folder = Path(tmp_folder) / "tables"
    folder.mkdir()
    _copy_table(data_dir("sf0.001"), folder, "film_ratings")
    first = split_of(spark, str(folder))
    first_rows = _rows(first)
    again = split_of(spark, str(folder))
    assert again.inputFiles() and set(again.inputFiles()) == set(first.inputFiles())
    assert _rows(again) == first_rows

    # Replacing the log's file changes its fingerprint, so the split is rebuilt from the new rows.
    shutil.rmtree(folder / "film_ratings.parquet", ignore_errors=True)
    (folder / "film_ratings.parquet").unlink(missing_ok=True)
    _copy_table(data_dir("odd"), folder, "film_ratings")
    changed = split_of(spark, str(folder))
    assert not set(changed.inputFiles()) & set(first.inputFiles())
    assert changed.count() == current(spark, str(folder)).count()
