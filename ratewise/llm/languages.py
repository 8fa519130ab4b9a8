"""Language identification by bit-sliced Bloom filters of character n-grams.

Every slot of the filter holds one bit per language, so a single lookup
returns all languages that an n-gram is common in.  For a text, the n-grams
of each language are counted, hits that the filter reports by chance are taken off, and the
language with most of them wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of an n-gram, and n-grams looked up at a time.
GRAM = 4
BLOCK = 1 << 20

SLOT_BITS = 20
MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))

#: An n-gram belongs to a language if it makes up this share of its n-grams, and this part of its largest share.
MIN_SHARE = 1e-5
MIN_PART = 0.1

UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def grams(text: str) -> np.ndarray:
    """All ``GRAM``-byte strings of the lower-cased words of a text, one blank between words."""
    words = b" ".join([b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""])
    n = max(0, len(words) - GRAM + 1)
    return np.ndarray(n, "<u4", words, strides=(1,)) if n else np.zeros(0, "<u4")


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` holds a bit per language, 64 to a row; ``by_chance`` is each language's false-positive rate."""

    languages: tuple[str, ...]
    slots: np.ndarray
    by_chance: np.ndarray

    @staticmethod
    def positions(keys: np.ndarray) -> Iterator[np.ndarray]:
        wide = keys.astype(np.uint64)
        return ((wide * m) >> np.uint64(64 - SLOT_BITS) for m in MULTIPLIERS)

    @classmethod
    def build(cls, languages: tuple[str, ...], keys: np.ndarray, masks: np.ndarray) -> LanguageFilter:
        """From n-grams and the languages of each, as bits of one or more columns of 64."""
        slots = np.zeros((masks.shape[1], 1 << SLOT_BITS), np.min_scalar_type((1 << min(len(languages), 64)) - 1))
        for at in cls.positions(keys):
            for own, bits in zip(slots, masks.T):
                np.bitwise_or.at(own, at, bits.astype(slots.dtype))
        filled = cls.per_language(slots, len(languages)) / slots.shape[1]
        return cls(languages, slots, filled ** len(MULTIPLIERS))

    @staticmethod
    def per_language(found: np.ndarray, n: int) -> np.ndarray:
        """How many columns of ``found`` have each of ``n`` languages' bits."""
        return np.array([np.count_nonzero(found[i // 64] & found.dtype.type(1 << i % 64)) for i in range(n)], float)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of all languages' hits, ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        keys = grams(text)
        hits = np.zeros(len(self.languages))
        for start in range(0, len(keys), BLOCK):
            found = np.bitwise_and.reduce([self.slots[:, at] for at in self.positions(keys[start : start + BLOCK])])
            hits += self.per_language(found, len(hits))
        real = np.maximum(hits - len(keys) * self.by_chance, 0) / (1 - self.by_chance)
        best = int(np.argmax(real))
        return self.languages[best], float(real[best] / max(real.sum(), 1e-9))


def learn_languages(docs: DataFrame, docs_per_language: int = 4000) -> LanguageFilter:
    """Fit a filter on the ``text`` and ``lang`` of ``docs``.

    About ``docs_per_language`` rows of each language are used, picked by
    hash.  Rows without a text or language are left out.  Without any rows
    the filter knows no language and calls every text ``und``.
    """
    known = docs.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = tuple(sorted(sizes, key=lambda name: (-sizes[name], name)))
    if not names:
        return LanguageFilter((), np.zeros((1, 1), np.uint8), np.zeros(0))
    facts = F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, i)])
    share = F.create_map(*[F.lit(x) for n in names for x in (n, docs_per_language / sizes[n])])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(draw < share[F.col("lang")]).select(facts[F.col("lang")].alias("language"), "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                keys, n = np.unique(np.concatenate([grams(text) for text in texts]), return_counts=True)
                yield pd.DataFrame({"language": language, "gram": keys.astype(np.int64), "n": n})

    counts = sample.mapInPandas(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    common = (
        counts.join(totals, "language")
        .withColumn("share", F.col("n") / F.col("total"))
        .where(F.col("share") >= MIN_SHARE)
        .withColumn("top", F.max("share").over(Window.partitionBy("gram")))
        .where(F.col("share") >= MIN_PART * F.col("top"))
        .groupBy("gram")
        .agg(F.collect_set("language").alias("languages"))
        .toPandas()  # at most 1 / MIN_SHARE n-grams for each language
    )
    masks = np.zeros((len(common), (len(names) + 63) // 64), np.uint64)
    for row, ids in zip(masks, common["languages"]):
        for i in ids:
            row[i // 64] |= np.uint64(1 << i % 64)
    return LanguageFilter.build(names, common["gram"].to_numpy(np.uint32), masks)


def language(text: Column, known: LanguageFilter) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([known.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predicted(text)
