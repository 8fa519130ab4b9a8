"""The pipeline's stages on a small made-up corpus with odd rows."""

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def folder(docs, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1), (9, 1)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, docs, texts, folder):
    stages = dict(pipeline.STAGES)
    once = stages["exact dedup"](spark, docs, folder)
    assert once.columns == docs.columns
    ids = [r["doc_id"] for r in once.collect()]
    assert sorted(i for i in ids if i) == [1, 3, 4, 6, 7, 8, 9, 9, 10, 11] and ids.count(None) == 1
    for name in ("quality classifier", "near dedup", "suffix-array dedup"):
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= len(texts)
        assert stages[name](spark, docs.where("false"), folder).count() == 0
    cleaned = {r["doc_id"]: r["text"] for r in stages["suffix-array dedup"](spark, once, folder).collect()}
    assert cleaned[3].startswith(texts[2][1][:500]) and len(cleaned[3]) < len(texts[2][1])
    assert cleaned[11] == texts[-1][1]


def test_near_copies_leave_one(spark, folder):
    text = prose(50, 900)
    rows = [(5, text), (4, text + " end"), (8, prose(51, 900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r[0] for r in pipeline.drop_near_duplicates(spark, docs, folder).collect()) == [4, 8]


def test_rows_that_share_an_id_stay_apart(spark, folder):
    text = prose(60, 900)
    rows = [(5, text, 777, "h"), (4, text + " end", 1, "h"), (5, prose(61, 900), 3, "i"), (None, prose(62, 900), 4, "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long, _hash string")
    assert sorted(r["_id"] for r in pipeline.drop_near_duplicates(spark, docs, folder).collect()) == [1, 3, 4]
    assert sorted(r["_id"] for r in pipeline.drop_exact_duplicates(spark, docs, folder).collect()) == [1, 3, 4, 777]


def test_whole_pipeline(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    assert {1, 7, 9} <= {r["doc_id"] for r in packed}
    assert all(len(r["ids"]) == 4 * r["length"] for r in packed)
