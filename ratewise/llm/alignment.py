"""Alignment of two tokenizers on the same text: which of their tokens overlap.

A byte-level BPE (read by ``tokenizers``) and a piece model (read by
``sentencepiece``) both report where their tokens lie in the text.  Those
spans are coarse: tokens that hold only some bytes of a character share its
span or have an empty one.  There the decoded bytes of the tokens place the
cuts.

Where no token goes on from a visible character into a space or line break,
texts can be cut there, and each distinct part is aligned once.  How many documents link a pair of tokens is counted over the
whole corpus.  Documents travel in chunks, and a chunk asks once for the
count of each pair in it.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.session import materialize

#: Characters of text per chunk; a longer document makes a chunk of its own.
CHUNK_CHARS = 1 << 23

#: Distinct parts whose alignments a Python process keeps at least, and the longest that it keeps.
KEPT_PARTS = 1 << 18
KEPT_CHARS = 1 << 8

#: Parts that are tokenised in one go.
BATCH = 1 << 12

_CUT = re.compile(r"(?<=\S)(?=[ \n])(?! *\Z)")

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_ALIGNED = (
    f"chunk string, {DOCUMENT}, parts array<int>, "
    "pair_a array<int>, pair_b array<int>, pair_docs array<long>, part_sizes array<int>, part_pairs array<int>"
)


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte offset at which each token ends.

    A span as long as its token's bytes ends there.  Others belong to tokens
    that share a character; those are counted on from the last sure end.
    """
    counted = np.cumsum(sizes)
    sure = np.maximum.accumulate(np.where(ends - starts == sizes, np.arange(len(sizes)), -1))
    return counted + np.where(sure >= 0, ends[sure] - counted[sure], 0)


#: Alignment of a piece of text: tokens of either side, groups and links; then the groups, each written as
#: ``a,a|b;``, and the links as 64-bit ``a << 32 | b``.  Plain tuples, which the garbage collector need not visit.
Part = tuple[int, int, int, int, bytes, bytes]
NO_TOKENS: Part = (0, 0, 0, 0, b"", b"")


class Aligner:
    """Both tokenizers, with the alignments of parts seen lately."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        value = byte_values()
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(value[c] for c in token)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes))
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = {mark: np.array([b"%d%s" % (i, mark) for i in range(most)], object) for mark in (b",", b"|", b";")}
        self.cuttable = not any(re.search("[^▁]▁|\n", piece) for piece in pieces)
        self.lately: dict[str, Part | None] = {}
        self.before: dict[str, Part | None] = {}

    def parts(self, text: str) -> list[str]:
        """Parts that align by themselves as they do within ``text``, which starts with a space."""
        return _CUT.split(text) if self.cuttable else [text]

    def align(self, parts: Iterable[str]) -> list[Part | None]:
        """The alignment of each distinct part; None where a side's tokens do not spell it."""
        if len(self.lately) > KEPT_PARTS:
            self.lately, self.before = {}, self.lately
        found = {part: self.lately.get(part) or self.before.get(part) for part in parts}
        together = [part for part, known in found.items() if not known and part[-1] > " " and not part[-1].isspace() and "▁" not in part]
        for start in range(0, len(together), BATCH):
            some = [" a", *together[start : start + BATCH]]  # the piece model puts a space before the first
            aligned = self._align(some) if self.cuttable else None
            if aligned:
                found.update(zip(some[1:], aligned[1:]))
        for part, known in found.items():
            if not known:
                found[part] = self._align_alone(part)
        self.lately.update((part, known) for part, known in found.items() if len(part) <= KEPT_CHARS)
        return list(found.values())

    def _align_alone(self, part: str) -> Part | None:
        if part[0] == " ":
            aligned = self._align([part])
            return aligned and aligned[0]
        aligned = self._align([" a", part])
        return aligned and aligned[1]

    def _align(self, parts: list[str]) -> list[Part] | None:
        """Alignments of parts that follow each other in a text, the first of which starts with a space."""
        text = "".join(parts)
        data = text.encode()
        a, b = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="proto").pieces
        a_ids, b_ids = a.ids, [piece.id for piece in b]
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != data or b"".join(map(self.b_bytes.__getitem__, b_ids)) != data:
            return None
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        characters = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        a_spans = characters[np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a_ids))]
        b_spans = np.array([[piece.begin for piece in b], [piece.end for piece in b]]) + 1  # they leave out the first space
        a_ends = byte_ends(a_spans[::2], a_spans[1::2], self.a_sizes[a_ids])
        b_ends = byte_ends(*b_spans, self.b_sizes[b_ids])

        both = np.sort(np.concatenate([a_ends, b_ends]))
        again = both[1:] == both[:-1]
        cuts, common = both[np.append(True, ~again)], both[1:][again]
        links = a_ids[np.searchsorted(a_ends, cuts)] << 32 | b_ids[np.searchsorted(b_ends, cuts)]
        a_stops, b_stops = np.searchsorted(a_ends, common, "right"), np.searchsorted(b_ends, common, "right")
        groups = np.empty(len(a_ids) + len(b_ids), object)  # in each group the first side's tokens, then the other's
        for ids, stops, others, mark in ((a_ids, a_stops, np.append(0, b_stops), b"|"), (b_ids, b_stops, a_stops, b";")):
            group = np.searchsorted(stops, np.arange(len(ids)), "right")
            tokens = self.written[b","][ids]
            tokens[stops - 1] = self.written[mark][ids[stops - 1]]
            groups[np.arange(len(ids)) + others[group]] = tokens
        stops = np.cumsum([len(part.encode()) for part in parts])
        bounds = np.array([np.searchsorted(ends, stops, "right") for ends in (a_ends, b_ends, common, cuts)]).T
        groups, links = groups.tolist(), links.tobytes()
        out, t, c = [], 0, 0
        for n_a, n_b, n_groups, n_links in np.diff(bounds, axis=0, prepend=0).tolist():
            token, cut = t + n_a + n_b, c + n_links
            out.append((n_a, n_b, n_groups, n_links, b"".join(groups[t:token]), links[8 * c : 8 * cut]))
            t, c = token, cut
        return out


@lru_cache(maxsize=2)
def load_aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The aligner of two vocabulary files, kept with its parts for later tasks of the same Python process."""
    return Aligner(byte_level_file, piece_file)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def align_chunk(aligner: Aligner, ids: list[int | None], texts: list[str | None]) -> pd.DataFrame:
    """A row per document with its alignment, then one row with the pairs of the whole chunk."""
    numbers: dict[str, int] = {}

    def number(parts: list[str]) -> np.ndarray:
        return np.fromiter([numbers.setdefault(part, len(numbers)) for part in parts], np.int32, len(parts))

    dealt = [number(aligner.parts(" " + text) if text else []) for text in texts]
    found = aligner.align(numbers)
    odd = {i for i, part in enumerate(found) if part is None}
    if odd:  # a text with such a part is judged as a whole
        dealt = [number([" " + text]) if not odd.isdisjoint(parts.tolist()) else parts for text, parts in zip(texts, dealt)]
        found += aligner.align(list(numbers)[len(found) :])
    found = [part or NO_TOKENS for part in found]
    counts = np.array([part[:4] for part in found], np.int64).reshape(-1, 4)
    links = np.frombuffer(b"".join([part[5] for part in found]), np.int64)
    pairs, place = np.unique(links, return_inverse=True)
    sizes = counts[:, 3]
    starts = np.cumsum(sizes) - sizes
    pair_docs = np.zeros(len(pairs), np.int64)
    rows, written = [], [part[4] for part in found]
    for doc_id, parts in zip(ids, dealt):
        pair_docs[place[_ranges(starts[parts], sizes[parts])]] += 1  # once for each pair, however often it is listed
        groups = b"".join([written[i] for i in parts.tolist()])[:-1]
        digest = hashlib.sha256(groups).hexdigest() if groups else ""
        rows.append([doc_id, *counts[parts].sum(axis=0).tolist(), digest, parts])
    out = pd.DataFrame(rows, columns=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "parts"])
    columns = {
        "pair_a": pairs >> 32,
        "pair_b": pairs & 0xFFFFFFFF,
        "pair_docs": pair_docs,
        "part_sizes": sizes,
        "part_pairs": place,
    }
    out = pd.concat([out, pd.DataFrame({name: [values] for name, values in columns.items()})], ignore_index=True)
    out["doc_id"] = pd.array([*ids, None], "Int64")
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        out[name] = out[name].astype("Int64")
    out.insert(0, "chunk", uuid.uuid4().hex)
    return out.astype({"groups_sha256": object}).replace({np.nan: None})


def _score_documents(aligned: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
    """Add up the corpus-wide counts of the links of each document in a chunk."""
    whole = aligned["part_sizes"].notna()
    docs, chunk = aligned[~whole], aligned[whole].iloc[0]
    per_pair = np.zeros((len(values), 2), np.int64)
    per_pair[values["place"].to_numpy()] = values[["best", "docs"]].to_numpy(np.int64)
    sizes = np.asarray(chunk["part_sizes"], np.int64)
    totals = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(per_pair[np.asarray(chunk["part_pairs"], np.int64)], axis=0)])
    ends = np.cumsum(sizes)
    per_part = totals[ends] - totals[ends - sizes]
    sums = np.array([per_part[np.asarray(parts, np.int64)].sum(axis=0) for parts in docs["parts"]], np.int64).reshape(-1, 2)
    return docs[["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]].assign(n_best=sums[:, 0], count_sum=sums[:, 1])


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Align both tokenizers' tokens on every text of ``docs`` (``doc_id, text``), read after a space.

    Returns a row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``
    tokens; ``n_groups`` between common token ends; ``n_links`` pairs of
    overlapping tokens; ``n_best``, the links whose pair is linked in as many
    documents as any pair of its first token; ``count_sum``, those documents
    summed over all links; and ``groups_sha256`` of the groups written as
    ``a,a|b;a|b,b``.  A text that is null or empty, or that a tokenizer does
    not give back byte for byte, has no tokens and an empty digest.  Rows
    that repeat an id each count; other columns are ignored.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = load_aligner(byte_level_file, piece_file)
        ids, texts, chars = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids.append(None if doc_id is pd.NA else int(doc_id))
                texts.append(text)
                chars += len(text or "")
                if chars >= chunk_chars:
                    yield align_chunk(aligner, ids, texts)
                    ids, texts, chars = [], [], 0
        if ids:
            yield align_chunk(aligner, ids, texts)

    aligned = materialize(docs.select("doc_id", "text").mapInPandas(align, _ALIGNED), "aligned-texts")
    pairs = aligned.where("part_sizes is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pair_a", "pair_b", "pair_docs")).alias("place", "pair")
    ).select("chunk", "place", F.col("pair.pair_a").alias("a"), F.col("pair.pair_b").alias("b"), F.col("pair.pair_docs").alias("docs"))
    counts = materialize(pairs.groupBy("a", "b").agg(F.sum("docs").alias("docs")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    known = counts.join(highest, "a").select("a", "b", "docs", (F.col("docs") == F.col("highest")).cast("int").alias("best"))
    values = pairs.drop("docs").join(known, ["a", "b"]).select(F.col("chunk").alias("asked_by"), "place", "docs", "best")
    return (
        aligned.drop("pair_a", "pair_b", "pair_docs")
        .groupBy("chunk")
        .cogroup(values.groupBy("asked_by"))
        .applyInPandas(_score_documents, f"{DOCUMENT}, n_best long, count_sum long")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )
