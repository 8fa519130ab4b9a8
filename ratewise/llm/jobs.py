"""Runnable jobs over a folder of text tables: ``(spark, folder) -> DataFrame``.

Each applies one operator to a whole table.  Jobs whose texts, token ids or
spans would be bulky return digests of them.  Tokenizer files are looked up
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import bpe, centroids, languages, lengths, packing, quality, rules
from ratewise.llm.alignment import align_documents
from ratewise.llm.exact import exact_duplicates
from ratewise.llm.setjoin import similar_sets
from ratewise.llm.simhash import near_duplicates
from ratewise.llm.suffixes import remove_repeats
from ratewise.session import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_part(parts: int) -> Column:
    """A stable deal of documents into ``parts`` folds, by the CRC of the id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % parts


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without strings of 200 bytes that occur elsewhere too."""
    return remove_repeats(table(spark, folder, "documents"), 200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def identify_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").withColumn("held_out", _id_part(4) == 2)
    known = languages.learn_languages(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", languages.language(F.col("text"), known).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most 3 bits."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are the same but for white space, and which one stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def encode_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line-first quality rules on every document."""
    return rules.apply_rules(table(spark, folder, "documents")).drop("cleaned_text")


def token_lengths_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document length that occurs: what a context limit of so many tokens keeps."""
    ids = bpe.encode(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    counted = table(spark, folder, "documents").select(bpe.token_count(ids).alias("n_tokens"))
    return lengths.context_limits(materialize(lengths.length_histogram(counted, F.col("n_tokens")), "lengths"))


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    labels = table(spark, folder, "labels").where(_id_part(3) != 1)
    scored = quality.score_documents(table(spark, folder, "documents"), labels, keep=["doc_id"])
    return scored.select(
        "document.doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    ).select("doc_id", (_id_part(3) == 1).alias("held_out"), "score", "predicted")


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding around 16 centroids, with a digest of the final centroid."""
    found, final = centroids.cluster(table(spark, folder, "embeddings"), k=16, rounds=3)
    digests = [F.sha2(F.lit(",".join(map(str, centroid))), 256) for centroid in final.tolist()]
    return found.withColumn(
        "centroid_sha256", F.element_at(F.array(*digests), F.col("cluster") + 1) if digests else F.lit("")
    )


def align_tokenizers_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model overlap in every document."""
    return align_documents(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )


def similar_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return similar_sets(table(spark, folder, "documents"), words=2, percent=80)
