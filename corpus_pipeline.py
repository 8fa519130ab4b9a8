"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order.  A stage takes the documents that the one
before kept and returns those that it keeps, with the same columns; the last
returns token sequences.  Each result is written as Parquet before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.exact import exact_duplicates
from ratewise.llm.jobs import table, tokenizer_file
from ratewise.llm.packing import best_fit, token_pieces
from ratewise.llm.quality import score_documents
from ratewise.llm.simhash import near_duplicates
from ratewise.llm.suffixes import remove_repeats
from ratewise.session import materialize, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, rejects."""
    scored = score_documents(docs, table(spark, sf_dir, "labels"))
    return scored.where("score >= 0.5").select(*[F.col("document").getField(name).alias(name) for name in docs.columns])


def _identity() -> Column:
    """What tells documents apart: rows that repeat both id and text are one document."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("id"), text.alias("text"))


def _free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not use."""
    return "identity_" + "_" * max(map(len, docs.columns))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest ``doc_id``.

    Rows that repeat both ``doc_id`` and text are one document.
    """
    name = _free_name(docs)
    found = exact_duplicates(docs.select(_identity().alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col("doc_id").alias(name))
    return docs.withColumn(name, _identity()).join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest ``doc_id``."""
    name = _free_name(docs)
    found = near_duplicates(docs.select(_identity().alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    others = found.where("doc_id != component_id").select(F.col("doc_id").alias(name))
    return docs.withColumn(name, _identity()).join(others, name, "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once out of all texts.

    Documents of which nothing is left stay, with an empty text.
    """
    cleaned = remove_repeats(docs, 200, carried=tuple(docs.columns), whole_characters=True)
    text = F.col("kept_bytes").cast("string")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cleaned.select(*[changed.get(name, F.col("carried").getField(name)).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return best_fit(token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs, before = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before is not None:
            release(before)
        before = docs
    return STAGES[-1][1](spark, docs, sf_dir)
