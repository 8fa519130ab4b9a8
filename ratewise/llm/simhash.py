"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratewise.llm.components import components
from ratewise.llm.hamming import near_links
from ratewise.session import materialize

SEED = 42

#: Shingles whose bits are counted at a time.
BLOCK = 1 << 14


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[start : start + BLOCK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a signed long with the fingerprint's 64 bits."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, shingle_words) for text in texts], np.uint64).view(np.int64))

    return prints(text)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns a row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lower-case hex digits) and ``component_id``, the smallest ``doc_id`` that
    links reach.  Ids can be of any type that has an order.  Null, empty and
    blank texts have fingerprint 0 and are linked like others.  Rows that
    repeat an id are linked by their own texts only.  Rows without a
    ``doc_id`` take part in links; a group of only such rows has a null
    ``component_id``.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    prints = materialize(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")).withColumn("node", F.monotonically_increasing_id()),
        "distinct-simhash",
    )
    groups = components(near_links(prints, prints.count(), max_bits))
    grouped = prints.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    grouped = materialize(grouped.select("fingerprint", "lowest", "component"), "simhash-groups")
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = grouped.select("fingerprint", "component").join(lowest, "component")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
