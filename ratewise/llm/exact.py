"""Exact de-duplication by composable polynomial fingerprints.

A text is a number written in base ``BASE``, one digit per byte, taken modulo
a prime.  Chunks hash independently: the fingerprint of two chunks in a row
is the first one's, shifted by the second one's length, plus the second
one's.  So the parts of a huge document can be hashed by different tasks.
Texts with equal fingerprints are then compared byte by byte, in chunks, so
a collision never drops a document.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import materialize, release

#: Two primes below 2^31, whose products with a byte sum up within 64 bits.
PRIMES = (2147483647, 2147483629)
BASE = 1_000_003

#: Bytes hashed at a time, and bytes from which a document's parts go to different tasks.
CHUNK_BYTES = 1 << 16
PART_BYTES = 1 << 23

#: Copies that are compared with one copy of the text that stays.
COPIES_PER_SALT = 32


@lru_cache(maxsize=8)
def _powers(prime: int) -> np.ndarray:
    """``BASE`` to the powers CHUNK_BYTES - 1 down to 0."""
    out = [1]
    for _ in range(CHUNK_BYTES - 1):
        out.append(out[-1] * BASE % prime)
    return np.array(out[::-1], dtype=np.uint64)


def combine(left: int, right: int, right_length: int, prime: int) -> int:
    """The fingerprint of two byte strings in a row, from their own fingerprints."""
    return (left * pow(BASE, right_length, prime) + right) % prime


def fingerprint(data: bytes, prime: int) -> int:
    """Polynomial fingerprint of ``data``, chunk by chunk."""
    total, powers = 0, _powers(prime)
    for start in range(0, len(data), CHUNK_BYTES):
        digits = np.frombuffer(data, np.uint8, min(CHUNK_BYTES, len(data) - start), start).astype(np.uint64)
        digits += np.uint64(1)  # a zero byte is a digit too
        own = int(np.dot(digits, powers[-len(digits) :]) % np.uint64(prime))
        total = combine(total, own, len(digits), prime)
    return total


def _shifted_fingerprints(data: Column, bytes_after: Column, primes: tuple[int, int]) -> Column:
    """Fingerprints of a part of a text as it counts in the whole: shifted by the bytes that follow."""

    @F.pandas_udf("a long, b long")
    def prints(parts: pd.Series, after: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [[fingerprint(part, p) * pow(BASE, int(n), p) % p for p in primes] for part, n in zip(parts, after)],
            columns=["a", "b"],
        )

    return prints(data, bytes_after)


def _fingerprinted(texts: DataFrame, primes: tuple[int, int], part_bytes: int) -> DataFrame:
    """``row, doc_id, n_bytes, text_sha256, a, b`` of every text; long ones are hashed in parts by many tasks."""
    slim = ["row", "doc_id", "n_bytes", "text_sha256"]
    whole = texts.where(F.col("n_bytes") <= part_bytes).select(
        *slim, _shifted_fingerprints(F.col("data"), F.lit(0), primes).alias("h")
    )
    parts = (
        texts.where(F.col("n_bytes") > part_bytes)
        .select(*slim, "data", F.explode(F.expr(f"sequence(0L, (n_bytes - 1) div {part_bytes})")).alias("part"))
        .select(*slim, "part", F.substring("data", (F.col("part") * part_bytes + 1).cast("int"), F.lit(part_bytes)).alias("data"))
        .repartition("row", "part")
    )
    after = F.greatest(F.col("n_bytes") - (F.col("part") + 1) * part_bytes, F.lit(0))
    joined = (
        parts.select(*slim, _shifted_fingerprints(F.col("data"), after, primes).alias("h"))
        .groupBy(*slim)
        .agg(F.struct((F.sum("h.a") % primes[0]).alias("a"), (F.sum("h.b") % primes[1]).alias("b")).alias("h"))
    )
    return whole.unionByName(joined).select(*slim, "h.a", "h.b")


def _chunks(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """One row per chunk of ``data``; at least one per text."""
    return rows.withColumn("chunk", F.explode(F.expr(f"sequence(0L, greatest(n_bytes - 1, 0L) div {chunk_bytes})"))).withColumn(
        "data", F.substring("data", (F.col("chunk") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes))
    )


def _differing_rows(texts: DataFrame, copies: DataFrame, chunk_bytes: int) -> DataFrame:
    """Rows of ``copies`` (``row, kept_row, group_size``) whose text is not that of ``kept_row``.

    The text that stays is repeated once per ``COPIES_PER_SALT`` copies, so
    a group of any size spreads over many tasks.
    """
    salts = F.expr(f"group_size div {COPIES_PER_SALT} + 1")
    own = copies.select("row", "kept_row", F.pmod(F.xxhash64("row"), salts).alias("salt"), F.lit(False).alias("stays"))
    kept = copies.groupBy("kept_row").agg(F.max("group_size").alias("group_size")).select(
        F.col("kept_row").alias("row"), "kept_row", F.lit(None).cast("long").alias("salt"), F.lit(True).alias("stays"), salts.alias("salts")
    )
    compared = materialize(
        texts.select("row", "n_bytes", "data").join(own.unionByName(kept, allowMissingColumns=True), "row"), "compared-texts"
    )
    theirs = compared.where("stays").withColumn("salt", F.explode(F.expr("sequence(0L, salts - 1)")))
    sides = (
        _chunks(compared.where("not stays"), chunk_bytes).select("row", "kept_row", "salt", "chunk", "data"),
        _chunks(theirs, chunk_bytes).select("kept_row", "salt", "chunk", F.col("data").alias("kept_data")),
    )
    return sides[0].join(sides[1], ["kept_row", "salt", "chunk"]).where("data != kept_data").select("row").distinct()


def exact_duplicates(
    docs: DataFrame,
    primes: tuple[int, int] = PRIMES,
    part_bytes: int = PART_BYTES,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Find documents whose text is the same but for the amount and kind of white space.

    Returns a row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Of equal texts, the row with the smallest ``doc_id``
    stays; a null ``doc_id`` counts as the largest.  Of rows with the same
    ``doc_id`` and text, one stays.  A null text is an empty one, and all
    empty texts are equal.  Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    data = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary")
    texts = materialize(
        docs.select("doc_id", data.alias("data")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "data",
            F.octet_length("data").cast("long").alias("n_bytes"),
            F.sha2("data", 256).alias("text_sha256"),
        ),
        "normalised-texts",
    )
    unresolved = materialize(_fingerprinted(texts, primes, part_bytes), "fingerprints")
    resolved = []
    while True:
        key = ["n_bytes", "a", "b"]
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
        groups = unresolved.groupBy(*key).agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
        groups = materialize(  # a table of its own, so that the join below can split a group of very many copies
            groups.select(*key, F.col("first.row").alias("kept_row"), F.col("first.doc_id").alias("keep_id"), "group_size"),
            "groups",
        )
        assigned = materialize(unresolved.join(groups, key), "assigned")
        copies = assigned.where("row != kept_row").select("row", "kept_row", "group_size")
        differing = materialize(_differing_rows(texts, copies, chunk_bytes), "collisions")
        if differing.isEmpty():
            resolved.append(assigned)
            break
        resolved.append(assigned.join(differing, "row", "left_anti"))
        unresolved = materialize(assigned.join(differing, "row", "left_semi").select(unresolved.columns), "fingerprints")
    release(texts)
    out = resolved[0]
    if len(resolved) > 1:  # collisions were moved to groups of their own, so sizes are counted anew
        for more in resolved[1:]:
            out = out.unionByName(more)
        out = out.drop("group_size").join(out.groupBy("kept_row").agg(F.count(F.lit(1)).alias("group_size")), "kept_row")
    return out.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("kept_row")).alias("kept"), "text_sha256")
