"""Profiling jobs over the current ratings R."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import profiling as P
from ratewise.operators.effects import fit_effects
from ratewise.plans.common import CURRENT_RATINGS_CTE, current, items_of

ACTIVE_MIN_COUNT = 100


def dataset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, users, items and mean rating of R."""
    return P.dataset_summary(current(spark, folder))


DATASET_SUMMARY_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT item_id) AS BIGINT) AS n_items, avg(rating) AS mean_rating FROM R"""


def approx_dataset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset summary with approximate distinct counts (within 5%)."""
    return P.approx_dataset_summary(current(spark, folder))


def rating_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per rating value with its whole/half-star band."""
    return P.rating_distribution(current(spark, folder))


RATING_DISTRIBUTION_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT rating, CASE WHEN rating IN (1, 2, 3, 4, 5) THEN 'Whole' ELSE 'Half' END AS band,
       CAST(count(*) AS BIGINT) AS n FROM R GROUP BY rating"""


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of ratings with bins 0.25 wide."""
    return P.fixed_width_histogram(current(spark, folder), "rating", 0.25)


def _histogram_sql(values_cte: str, width_sql: str, eps: float = 0.0) -> str:
    """SQL for the right-closed centred histogram of ``vals(v)`` at width ``w``."""
    return f"""WITH {values_cte},
wd AS (SELECT {width_sql} AS w),
lb AS (SELECT CAST(floor(min(v) / (SELECT w FROM wd) - 0.5 + {eps} / (SELECT w FROM wd)) AS BIGINT) + 1 AS b0 FROM vals),
b AS (SELECT greatest(CAST(ceil(v / (SELECT w FROM wd) - 0.5 - {eps} / (SELECT w FROM wd)) AS BIGINT), (SELECT b0 FROM lb)) AS bin FROM vals),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT unnest(range((SELECT min(bin) FROM c), (SELECT max(bin) FROM c) + 1)) AS bin)
SELECT CAST(g.bin AS BIGINT) AS bin, CAST(g.bin AS DOUBLE) * (SELECT w FROM wd) AS center,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (bin)"""


RATING_HISTOGRAM_SQL = _histogram_sql(
    f"{CURRENT_RATINGS_CTE},\nvals AS (SELECT rating AS v FROM R)", "CAST(0.25 AS DOUBLE)"
)


def activity_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current ratings per user."""
    return P.activity_counts(current(spark, folder), "user_id")


ACTIVITY_COUNTS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM R GROUP BY user_id"""


def _profile(spark, folder, key):
    return P.activity_profile(P.activity_counts(current(spark, folder), key))


def user_activity_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """5%, 50% and 95% points, rounded mean and sd of ratings per user."""
    p = _profile(spark, folder, "user_id")
    return p.select("lower", F.bround("mean", 0).alias("mean"), "upper", "sd", "median")


def item_activity_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """5% and rounded 95% points, rounded mean, sd and median of ratings per item."""
    p = _profile(spark, folder, "item_id")
    return p.select(
        "lower", F.bround("mean", 0).alias("mean"), F.bround("upper", 0).alias("upper"), "sd", "median"
    )


def _profile_sql(key: str, round_upper: bool) -> str:
    upper = "quantile_cont(n, 0.95)"
    if round_upper:
        upper = f"round_even({upper}, 0)"
    return f"""WITH {CURRENT_RATINGS_CTE},
c AS (SELECT {key}, count(*) AS n FROM R GROUP BY {key})
SELECT CAST(quantile_cont(n, 0.05) AS DOUBLE) AS lower, CAST(round_even(avg(n), 0) AS DOUBLE) AS mean,
       CAST({upper} AS DOUBLE) AS upper, stddev_samp(n) AS sd, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median
FROM c"""


USER_ACTIVITY_PROFILE_SQL = _profile_sql("user_id", False)
ITEM_ACTIVITY_PROFILE_SQL = _profile_sql("item_id", True)


def approx_user_activity_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate activity quantiles per user with exact mean and sd."""
    counts = P.activity_counts(current(spark, folder), "user_id")
    return P.approx_activity_profile(counts).select("lower", "median", "upper", "mean", "sd")


def approx_item_activity_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate activity quantiles per item with exact mean and sd."""
    counts = P.activity_counts(current(spark, folder), "item_id")
    return P.approx_activity_profile(counts).select("lower", "median", "upper", "mean", "sd")


def user_activity_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of log10 ratings per user at 512 points."""
    return P.kernel_density(P.log10_counts(P.activity_counts(current(spark, folder), "user_id")))


def item_activity_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of log10 ratings per item at 512 points."""
    return P.kernel_density(P.log10_counts(P.activity_counts(current(spark, folder), "item_id")))


def _density_sql(key: str) -> str:
    return f"""WITH {CURRENT_RATINGS_CTE},
c AS (SELECT {key}, count(*) AS n FROM R GROUP BY {key}),
xs AS (SELECT log10(n) AS x FROM c),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM xs),
hb AS (SELECT *, 0.9 * CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                            WHEN sd > 0 THEN sd WHEN abs(lo) > 0 THEN abs(lo) ELSE 1 END
                     * pow(n, -0.2) AS h
       FROM s WHERE n >= 2),
g AS (SELECT CAST(t.i AS INTEGER) AS i,
             CASE WHEN t.i = 512 THEN hi ELSE lo + CAST(t.i - 1 AS DOUBLE) * ((hi - lo) / 511) END AS gx, h, n
      FROM hb, range(1, 513) t(i))
SELECT g.i, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - xs.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, xs GROUP BY g.i, g.gx, g.h, g.n"""


USER_ACTIVITY_DENSITY_SQL = _density_sql("user_id")
ITEM_ACTIVITY_DENSITY_SQL = _density_sql("item_id")


def most_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most current ratings."""
    return P.most_active(P.activity_counts(current(spark, folder), "user_id"), ["user_id"])


MOST_ACTIVE_USERS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM R GROUP BY user_id ORDER BY n DESC, user_id LIMIT 10"""


def _titled(spark, folder, top):
    return top.join(items_of(spark, folder).select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "n"
    )


def most_rated_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most rated items with titles (titles joined after the limit)."""
    counts = P.activity_counts(current(spark, folder), "item_id")
    return _titled(spark, folder, P.most_active(counts, ["item_id"]))


def least_rated_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten least rated of the rated items, with titles."""
    counts = P.activity_counts(current(spark, folder), "item_id")
    return _titled(spark, folder, P.least_active(counts, ["item_id"]))


MOST_RATED_ITEMS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT R.item_id, f.title, CAST(count(*) AS BIGINT) AS n FROM R LEFT JOIN films f USING (item_id)
GROUP BY R.item_id, f.title ORDER BY n DESC, R.item_id LIMIT 10"""

LEAST_RATED_ITEMS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT R.item_id, f.title, CAST(count(*) AS BIGINT) AS n FROM R LEFT JOIN films f USING (item_id)
GROUP BY R.item_id, f.title ORDER BY n ASC, R.item_id DESC LIMIT 10"""


def rare_key_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of items rated exactly once."""
    return P.rare_key_count(current(spark, folder), "item_id", 1)


RARE_KEY_COUNT_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_keys FROM (SELECT item_id FROM R GROUP BY item_id HAVING count(*) = 1)"""


def user_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw mean rating and count per user."""
    return P.entity_means(current(spark, folder), "user_id", 1)


def active_user_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw mean rating of users with at least 100 current ratings."""
    return P.entity_means(current(spark, folder), "user_id", ACTIVE_MIN_COUNT)


USER_MEANS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM R GROUP BY user_id"""

ACTIVE_USER_MEANS_SQL = USER_MEANS_SQL + f" HAVING count(*) >= {ACTIVE_MIN_COUNT}"


def user_mean_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histogram of users' mean ratings."""
    means = P.entity_means(current(spark, folder), "user_id", 1)
    return P.fixed_count_histogram(means, "mean_rating", 30)


USER_MEAN_HISTOGRAM_SQL = f"""WITH {CURRENT_RATINGS_CTE},
vals AS (SELECT avg(rating) AS v FROM R GROUP BY user_id),
wd AS (SELECT (max(v) - min(v)) / 29 AS w FROM vals),
lb AS (SELECT CAST(floor(min(v) / (SELECT w FROM wd) - 0.5) AS BIGINT) + 1 AS b0 FROM vals),
b AS (SELECT greatest(CAST(ceil(v / (SELECT w FROM wd) - 0.5) AS BIGINT), (SELECT b0 FROM lb)) AS bin FROM vals),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT unnest(range((SELECT min(bin) FROM c), (SELECT max(bin) FROM c) + 1)) AS bin)
SELECT CAST(g.bin AS BIGINT) AS bin, CAST(g.bin AS DOUBLE) * (SELECT w FROM wd) AS center,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (bin)
WHERE (SELECT w FROM wd) > 0
UNION ALL
SELECT 0, min(v), CAST(count(*) AS BIGINT) FROM vals HAVING max(v) = min(v)"""


def item_effect_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of unshrunk item effects with bins 0.5 wide."""
    items = fit_effects(current(spark, folder), ("item",), 0.0).items
    return P.fixed_width_histogram(items, "b_i", 0.5, eps=1e-8)


ITEM_EFFECT_HISTOGRAM_SQL = _histogram_sql(
    f"""{CURRENT_RATINGS_CTE},
m AS (SELECT avg(rating) AS mu FROM R),
vals AS (SELECT sum(rating - (SELECT mu FROM m)) / count(*) AS v FROM R GROUP BY item_id)""",
    "CAST(0.5 AS DOUBLE)",
    1e-8,
)
