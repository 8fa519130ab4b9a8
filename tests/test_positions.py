"""Places, running totals and the search for the last held-out row, over many ranges."""

from pyspark.sql import functions as F

from ratewise.operators import splitting
from ratewise.operators.positions import with_position, with_running_total


def _many_ranges(spark):
    return spark.range(1000).select((F.col("id") * 7919 % 1009).alias("k"), (F.col("id") % 5).alias("n"))


def test_positions_have_no_gaps(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = with_position(_many_ranges(spark), F.col("k").desc()).collect()
        totals = with_running_total(_many_ranges(spark), "n", "k").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_key = sorted(rows, key=lambda r: -r["k"])
    assert [r["position"] for r in by_key] == list(range(1, 1001))
    seen = 0
    for row in sorted(totals, key=lambda r: r["k"]):
        seen += row["n"]
        assert row["running_total"] == seen


def test_empty_table(spark):
    empty = _many_ranges(spark).limit(0)
    assert with_position(empty, "k").count() == 0
    assert with_running_total(empty, "n", "k").count() == 0
    rated = empty.select(F.col("k").alias("user_id"), F.col("n").alias("item_id"), F.lit(1.0).alias("rating"))
    assert splitting.quantile_cut_points(rated) == []
    assert splitting.stratified_split(rated).count() == 0


def test_split_is_the_same_however_far_the_search_goes(spark, monkeypatch):
    rated = spark.range(20_000).select(
        F.col("id").alias("user_id"), (F.col("id") % 7).alias("item_id"), (F.col("id") % 997 / 2).alias("rating")
    )
    held = lambda: {r["user_id"] for r in splitting.stratified_split(rated).where("is_holdout").collect()}
    usual = held()
    monkeypatch.setattr(splitting, "_DIGITS", 1)
    monkeypatch.setattr(splitting, "_SORTED_ROWS", 1)
    assert held() == usual
    sizes = splitting.cuts_and_sizes(rated, "rating")[1]
    assert len(sizes) == 4 and len(usual) == sum(splitting.holdout_size(n, 0.1) for n in sizes.values())
