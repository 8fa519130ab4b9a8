"""Additive effect models: rating ~ mu + b_i + b_u, shrunk with a penalty lam.

With sums and counts over the rows of one item or one user::

    mu  = mean(rating)
    b_i = sum(rating - mu)       / (n_i + lam)
    b_u = sum(rating - mu - b_i) / (n_u + lam)     (b_i at the same lam)

Effects are fitted in sequence, items first, then users, once.  ``lam = 0``
gives plain mean residuals.  The global mean is a single scalar aggregate;
the item table is one grouped aggregate (two-phase, so a hot item is
combined map-side).  The user fit looks up every row's item effect and then
brings each user's rows together before adding them up: rows of one task
have nearly as many users as ratings, so sums per task would save nothing
and fill its memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators.lookup import look_up

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("effect", T.DoubleType()),
        T.StructField("lam", T.DoubleType()),
    ]
)


def mean_rating(df: DataFrame, rating: str = "rating") -> tuple[int, float | None]:
    """Row count and mean rating of ``df`` (mean is None when empty)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.avg(rating).alias("mu")).first()
    return int(row["n"]), row["mu"]


def item_statistics(df: DataFrame, mu: float) -> DataFrame:
    """Per item: n_i and s_i = sum(rating - mu); independent of lam.

    Half stars add up without rounding, so ``mu`` is taken off the sum and
    the result does not depend on the order of rows.
    """
    return df.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_i"),
        (F.sum("rating") - F.count(F.lit(1)) * F.lit(mu)).alias("s_i"),
    )


def item_effects_from_stats(stats: DataFrame, lam: float) -> DataFrame:
    return stats.select(
        "item_id",
        F.col("n_i").alias("n"),
        (F.col("s_i") / (F.col("n_i") + F.lit(float(lam)))).alias("b_i"),
    )


def user_effects_after(df: DataFrame, items: DataFrame, mu: float, lam: float) -> DataFrame:
    """Per user: n and b_u = sum(rating - mu - b_i) / (n + lam), items fitted first."""
    joined = look_up(df.select("user_id", "item_id", "rating"), items.select("item_id", "b_i"), "item_id")
    return joined.select("user_id", "rating", "b_i").repartition("user_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        (
            F.sum(F.col("rating") - F.lit(mu) - F.col("b_i"))
            / (F.count(F.lit(1)) + F.lit(float(lam)))
        ).alias("b_u"),
    )


@dataclass
class EffectsModel:
    """A fitted mean, item and user effects model.

    ``items`` has columns (item_id, n, b_i) and ``users`` (user_id, n, b_u);
    either is None when the model leaves that effect out.
    """

    mu: float | None
    lam: float
    n: int
    items: DataFrame | None = None
    users: DataFrame | None = None

    def transform(self, pairs: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Add ``prediction`` = mu + b_i + b_u to user-item rows; no clipping.

        A pair whose item or user has no fitted effect gets a null
        prediction, so an error metric cannot silently skip it.
        """
        out = pairs
        pred = F.lit(self.mu).cast("double")
        if self.items is not None:
            out = look_up(out, self.items.select("item_id", F.col("b_i").alias("_b_i")), "item_id", "left")
            pred = pred + F.col("_b_i")
        if self.users is not None:
            out = out.join(self.users.select("user_id", F.col("b_u").alias("_b_u")), "user_id", "left")
            pred = pred + F.col("_b_u")
        return out.select(*pairs.columns, pred.alias(prediction))

    def contents(self, spark: SparkSession | None = None) -> DataFrame:
        """The model as one table: kind ('mean', 'item', 'user'), id, n, effect, lam."""
        frames = []
        lam = F.lit(float(self.lam))
        if self.items is not None:
            frames.append(
                self.items.select(
                    F.lit("item").alias("kind"),
                    F.col("item_id").alias("id"),
                    F.col("n").cast("bigint").alias("n"),
                    F.col("b_i").alias("effect"),
                    lam.alias("lam"),
                )
            )
        if self.users is not None:
            frames.append(
                self.users.select(
                    F.lit("user").alias("kind"),
                    F.col("user_id").alias("id"),
                    F.col("n").cast("bigint").alias("n"),
                    F.col("b_u").alias("effect"),
                    lam.alias("lam"),
                )
            )
        session = spark or (frames[0].sparkSession if frames else SparkSession.getActiveSession())
        head = session.createDataFrame(
            [("mean", None, self.n, self.mu, float(self.lam))], MODEL_SCHEMA
        )
        out = head
        for frame in frames:
            out = out.unionByName(frame)
        return out

    def save(self, path: str) -> None:
        """Save the model as a Parquet table partitioned by kind."""
        self.contents().write.partitionBy("kind").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectsModel":
        table = spark.read.schema(MODEL_SCHEMA).parquet(path)
        head = table.where(F.col("kind") == "mean").first()
        items = table.where(F.col("kind") == "item").select(
            F.col("id").alias("item_id"), "n", F.col("effect").alias("b_i")
        )
        users = table.where(F.col("kind") == "user").select(
            F.col("id").alias("user_id"), "n", F.col("effect").alias("b_u")
        )
        has_items = table.where(F.col("kind") == "item").limit(1).count() > 0
        has_users = table.where(F.col("kind") == "user").limit(1).count() > 0
        return cls(
            mu=head["effect"],
            lam=head["lam"],
            n=int(head["n"]),
            items=items if has_items else None,
            users=users if has_users else None,
        )


def fit_effects(
    df: DataFrame,
    effects: tuple[str, ...] = ("item", "user"),
    lam: float = 0.0,
    mu: float | None = None,
) -> EffectsModel:
    """Fit the global mean and, in order, the item and user effects at ``lam``.

    ``effects`` is a prefix of ("item", "user"): () is the global-mean
    model, ("item",) adds b_i, ("item", "user") adds b_u after b_i.
    """
    n, fitted_mu = mean_rating(df)
    mu = fitted_mu if mu is None else mu
    model = EffectsModel(mu=mu, lam=float(lam), n=n)
    if not effects or mu is None:
        return model
    items = item_effects_from_stats(item_statistics(df, mu), lam)
    model.items = items
    if "user" in effects:
        model.users = user_effects_after(df, items, mu, lam)
    return model


def shrinkage_report(df: DataFrame, lam: float = 3.0) -> DataFrame:
    """Per item: n, sqrt(n), the unshrunk and the shrunk effect from one aggregate."""
    _, mu = mean_rating(df)
    stats = item_statistics(df, mu if mu is not None else 0.0)
    return stats.select(
        "item_id",
        F.col("n_i").alias("n"),
        F.sqrt(F.col("n_i").cast("double")).alias("sqrt_n"),
        (F.col("s_i") / F.col("n_i")).alias("original"),
        (F.col("s_i") / (F.col("n_i") + F.lit(float(lam)))).alias("regularized"),
    )


def rank_items(
    effects: DataFrame,
    items: DataFrame,
    k: int = 10,
    end: str = "top",
) -> DataFrame:
    """The ``k`` items with the largest (``top``) or smallest (``bottom``) b_i.

    Ordered by b_i rounded to 9 decimals, then item_id ascending, so float
    noise cannot split a tie.  Titles are joined after the limit, so only
    k rows meet the catalogue.
    """
    key = F.round(F.col("b_i"), 9)
    order = [key.desc() if end == "top" else key.asc(), F.col("item_id").asc()]
    best = effects.select("item_id", "b_i", "n").orderBy(*order).limit(k)
    return best.join(items.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "b_i", F.col("n").cast("bigint").alias("n")
    )
