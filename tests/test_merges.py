"""Merges into stored tables and replayed stream batches: by key, append-only, idempotent."""

import datetime as dt
import os
from ratewise.operators.cleaning import compact_current_table, merge_into_table, read_current_table

LOG = "user_id bigint, item_id bigint, rating double, ts bigint, ingested_at timestamp"
T0 = dt.datetime(2020, 1, 1)


def _files(path):
    return {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}


def test_rating_merge_replaces_by_key_and_keeps_files(spark, tmp_folder):
    table = f"{tmp_folder}/current"
    spark.createDataFrame([(1, 10, 3.0, 100, T0), (2, 10, 4.0, 100, T0)], LOG).write.parquet(table)
    before = _files(table)
    batch = spark.createDataFrame(
        [
            (1, 10, 5.0, 200, T0),   # newer re-rating replaces the stored row
            (2, 10, 1.0, 50, T0),    # older row loses to the stored one
            (3, 11, 2.5, 100, T0),   # new key
            (4, 12, 7.0, 100, T0),   # off the scale: quarantined
            (None, 12, 3.0, 100, T0),
        ],
        LOG,
    )
    merged = merge_into_table(spark, table, batch, quarantine_path=f"{tmp_folder}/bad")
    expected = [(1, 10, 5.0, 200), (2, 10, 4.0, 100), (3, 11, 2.5, 100)]
    assert sorted(tuple(r)[:4] for r in merged.collect()) == expected
    assert before <= _files(table)
    assert spark.read.parquet(f"{tmp_folder}/bad").count() == 2
    merge_into_table(spark, table, batch, quarantine_path=f"{tmp_folder}/bad")
    assert sorted(tuple(r)[:4] for r in read_current_table(spark, table).collect()) == expected
    assert spark.read.parquet(f"{tmp_folder}/bad").count() == 2
    early_reader = read_current_table(spark, table)
    for _ in range(2):  # compacting again changes nothing
        assert sorted(tuple(r)[:4] for r in compact_current_table(spark, table).collect()) == expected
        assert sorted(tuple(r)[:4] for r in read_current_table(spark, table).collect()) == expected
    later = spark.createDataFrame([(3, 11, 1.0, 300, T0), (2, 10, 1.0, 60, T0), (5, 10, 2.0, 1, T0)], LOG)
    merged = merge_into_table(spark, table, later)
    expected_later = [(1, 10, 5.0, 200), (2, 10, 4.0, 100), (3, 11, 1.0, 300), (5, 10, 2.0, 1)]
    assert sorted(tuple(r)[:4] for r in merged.collect()) == expected_later
    assert sorted(tuple(r)[:4] for r in compact_current_table(spark, table).collect()) == expected_later
    assert sorted(tuple(r)[:4] for r in early_reader.collect()) == expected
    assert before <= _files(table)
