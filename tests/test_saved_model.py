"""A saved effects model reloads with mu, lam and both effect tables and scores pairs identically."""

from pyspark.sql import functions as F

from ratewise.operators.cleaning import current_ratings
from ratewise.operators.effects import EffectsModel, fit_effects
from ratewise.sources.tables import rating_log
from tests.conftest import data_dir


def test_reloaded_model_scores_exactly_as_fitted(spark, tmp_folder):
    ratings = current_ratings(rating_log(spark, data_dir("odd")))
    model = fit_effects(ratings, ("item", "user"), 3.0)
    path = f"{tmp_folder}/model"
    model.save(path)
    loaded = EffectsModel.load(spark, path)
    # Known pairs plus pairs with an unseen user, an unseen item and both.
    unseen = spark.createDataFrame([(-1, -1), (-1, None), (None, -2)], "user_id bigint, item_id bigint")
    known = ratings.select("user_id", "item_id")
    pairs = known.unionByName(unseen).unionByName(
        known.orderBy("user_id", "item_id").limit(5).select(F.lit(-7).cast("bigint").alias("user_id"), "item_id")
    )
    fitted = {(r[0], r[1]): r[2] for r in model.transform(pairs).select("user_id", "item_id", "prediction").collect()}
    again = {(r[0], r[1]): r[2] for r in loaded.transform(pairs).select("user_id", "item_id", "prediction").collect()}
    assert fitted == again
    assert any(v is None for v in fitted.values())
    kinds = {r["kind"] for r in loaded.contents(spark).collect()}
    assert kinds == {"mean", "item", "user"}
    assert {r["lam"] for r in loaded.contents(spark).collect()} == {3.0}
