"""Jobs over the rating log's history: past states and features without a look ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators.history import rating_versions, ratings_with_history
from ratewise.plans.common import CURRENT_RATINGS_CTE, current
from ratewise.session import scratch_path
from ratewise.sources.tables import rating_log


def rating_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating that was ever current and the time it held, written as a table and read back."""
    path = scratch_path(spark, "rating-versions")
    versions = rating_versions(rating_log(spark, folder))
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


RATING_VERSIONS_SQL = f"""WITH {CURRENT_RATINGS_CTE},
versions AS (
  SELECT DISTINCT * FROM valid_log v
  WHERE NOT EXISTS (
    SELECT 1 FROM valid_log w
    WHERE w.user_id = v.user_id AND w.item_id = v.item_id AND w.ingested_at <= v.ingested_at
      AND (w.ts > v.ts OR (w.ts = v.ts AND (w.ingested_at > v.ingested_at
           OR (w.ingested_at = v.ingested_at AND w.rating > v.rating)))))
)
SELECT *, lead(ingested_at) OVER (PARTITION BY user_id, item_id ORDER BY ingested_at) AS valid_to FROM versions"""


def ratings_with_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each current rating beside what its user and its item had received before it."""
    return ratings_with_history(current(spark, folder))


RATINGS_WITH_HISTORY_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT user_id, item_id, rating, ts,
       count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean,
       count(*) OVER i AS item_n, avg(rating) OVER i AS item_mean
FROM R
WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       i AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
