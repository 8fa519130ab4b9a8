"""Removal of long repeated substrings, by induced suffix sorting of candidate segments.

A substring of ``length`` bytes that starts at two places must go at both.
Sorting every suffix of a corpus would do, but nearly all suffixes are unique,
so the work is narrowed first, without losing a match:

1. Every window of ``length`` bytes has an anchor, its leftmost smallest hashed
   ``GRAM``-byte string.  Equal windows have equal anchors at equal distances.
   Neighbouring windows that share an anchor form a segment.
2. Segments whose anchor occurs once hold nothing repeated.  Segments equal
   to another one are repeated as a whole.
3. What is left are segments that agree with others in part, at the edges of
   copied passages.  They are dealt out and externally sorted by anchor; each
   task then induces the order of all their suffixes from right to left, and
   carries the common prefix of neighbours along.  A window is repeated if
   that prefix reaches over all of it.

Anchors with very many different segments are split by window instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import materialize, release

GRAM = 64
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

#: Window starts that are hashed at a time; a position in a block takes POSITION_BITS bits.
BLOCK = 1 << 19
POSITION_BITS = 21

#: Different segments of one anchor that one task still sorts (about 100 MB), and segments sorted at a time.
SORTED_SEGMENTS = 1 << 16
SORT_BATCH = 8192


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2^64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def segments(data: np.ndarray, owner: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Segments of one block: ``at`` (first window), ``windows``, ``to_anchor``, ``anchor`` and ``digest``."""
    powers, inverse = _powers(BLOCK + max(length, 1 << 12))
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:n], out=sums[1:])
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[: n - GRAM + 1])
    low = np.uint64((1 << POSITION_BITS) - 1)
    keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_min(keyed, length - GRAM + 1) & low).astype(np.int64)
    first, last = owner[: len(anchors)], owner[length - 1 :]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1]) | (last[1:] != last[:-1])
    at = np.flatnonzero(new)
    windows = np.diff(np.append(at, len(anchors)))
    inside = first[at] == last[at]
    at, windows = at[inside], windows[inside]
    to_anchor = anchors[at] - at
    content = (sums[at + windows - 1 + length] - sums[at]) * inverse[at]
    digest = _mixed(content + _mixed((windows * 4096 + to_anchor).astype(np.uint64)))
    return {"at": at, "windows": windows, "to_anchor": to_anchor, "anchor": grams[anchors[at]], "digest": digest}


def _combined(found: dict[str, np.ndarray], owner: np.ndarray) -> tuple[pd.DataFrame, pd.DataFrame]:
    """One segment of each content with its number of copies, and the other copies' windows put together."""
    _, kept, copies = np.unique(found["digest"], return_index=True, return_counts=True)
    one = pd.DataFrame({k: v[kept].view(np.int64) if v.dtype == np.uint64 else v[kept] for k, v in found.items()})
    one["copies"] = copies
    rest = np.ones(len(found["at"]), bool)
    rest[kept] = False
    at, windows = found["at"][rest], found["windows"][rest]
    if not len(at):
        return one, pd.DataFrame({"at": at, "windows": windows})
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + windows[:-1]) | (owner[at[1:]] != owner[at[:-1]])
    return one, pd.DataFrame({"at": at[new], "windows": np.add.reduceat(windows, np.flatnonzero(new))})


def _scan(length: int):
    """Yields segments (with an anchor) and stretches that are known to be repeated (without one)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = np.cumsum(batch["data"].str.len().to_numpy())
            begins = np.append(0, ends[:-1])
            data = np.frombuffer(b"".join(batch["data"]), np.uint8)
            for low in range(0, len(data) - length + 1, BLOCK):
                block = slice(low, min(low + BLOCK + length - 1, len(data)))
                first, last = np.searchsorted(ends, (low, block.stop - 1), "right")
                inside = np.diff(np.minimum(ends[first : last + 1], block.stop), prepend=low)
                owner = np.repeat(np.arange(first, last + 1, dtype=np.int32), inside)
                for part in _combined(segments(data[block], owner, length), owner):
                    row = owner[part["at"].to_numpy()]
                    part = part.reindex(columns=["at", "windows", "to_anchor", "copies", "anchor", "digest"])
                    part.insert(0, "id", batch["id"].to_numpy()[row])
                    part.insert(1, "hash", batch["hash"].to_numpy()[row])
                    part["at"] += low - begins[row]
                    yield part.astype({"to_anchor": "Int32", "copies": "Int64", "anchor": "Int64", "digest": "Int64"})

    return scan


def induce(rows: np.ndarray, sizes: np.ndarray, group: np.ndarray, to_anchor: np.ndarray, length: int) -> np.ndarray:
    """For aligned segments, whether each window (by its distance to the anchor) starts in another one too.

    ``rows`` holds the segments' bytes with their anchors in one column,
    at ``length``.  Suffixes start in order behind the last column.  Each
    column to the left then induces the order of the suffixes that start
    there: by group, by byte and by the order so far.  ``common[i]`` is the
    common prefix of the suffixes in places i - 1 and i.
    """
    n, width = rows.shape
    order, common = np.argsort(group, kind="stable"), np.zeros(n, np.int64)
    repeated = np.zeros((n, length), bool)
    begin, end = length - to_anchor, length - to_anchor + sizes
    for column in range(width - 1, -1, -1):
        byte = np.where((column >= begin) & (column < end), rows[:, column].astype(np.int64), -1)
        key = (group * 257 + byte + 1)[order]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        same = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] % 257 > 0)) + 1
        prefix = np.zeros(n, np.int64)
        if len(same):
            spans = np.column_stack((moved[same - 1] + 1, moved[same] + 1)).ravel()
            prefix[same] = 1 + np.minimum.reduceat(np.append(common, 0), spans)[::2]
        order, common = order[moved], prefix
        if column <= length:
            long = common >= length
            hit = long.copy()
            hit[:-1] |= long[1:]
            if column > 0:
                repeated[order, length - column] = hit
    return repeated


def _sort(length: int):
    """Yields the repeated stretches of segments that come sorted by anchor."""

    def solve(batch: pd.DataFrame) -> pd.DataFrame:
        to_anchor = batch["to_anchor"].to_numpy(np.int64)
        rows = np.zeros((len(batch), 2 * length), np.uint8)
        for row, shift, segment in zip(rows, to_anchor, batch["segment"]):
            row[length - shift : length - shift + len(segment)] = np.frombuffer(segment, np.uint8)
        group = np.unique(batch["anchor"].to_numpy(np.int64), return_inverse=True)[1]
        hits = induce(rows, batch["segment"].str.len().to_numpy(np.int64), group, to_anchor, length)
        row, distance = np.nonzero(hits)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (distance[1:] != distance[:-1] + 1)
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, len(row)))
        own = batch.iloc[row[first]]
        at = own["at"] + own["to_anchor"] - distance[first] - windows + 1
        return pd.DataFrame({"id": own["id"], "hash": own["hash"], "at": at, "windows": windows})

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SORT_BATCH:
                rows = pd.concat(held)
                ready = (rows["anchor"] != rows["anchor"].iloc[-1]).to_numpy()
                held = [rows[~ready]]
                if ready.any():
                    yield solve(rows[ready])
        if held:
            yield solve(pd.concat(held))

    return sort


def _whole_characters(text: bytes, covered: np.ndarray) -> np.ndarray:
    """``covered``, widened to all bytes of every character that it touches."""
    first = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return np.repeat(np.logical_or.reduceat(covered, first), np.diff(first, append=len(text)))


def _without(length: int, whole_characters: bool):
    @F.pandas_udf("kept binary, n_spans long")
    def cut(data: pd.Series, stretches: pd.Series) -> pd.DataFrame:
        out = []
        for text, packed in zip(data, stretches):
            if packed is None:
                out.append((text, 0))
                continue
            packed = np.asarray(packed, np.int64)
            at, windows = packed >> 31, packed & ((1 << 31) - 1)
            edges = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + windows + length - 1, minlength=len(text) + 1)
            covered = np.cumsum(edges[:-1]) > 0
            if whole_characters:
                covered = _whole_characters(text, covered)
            n_spans = int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))
            out.append((np.frombuffer(text, np.uint8)[~covered].tobytes(), n_spans))
        return pd.DataFrame(out, columns=["kept", "n_spans"])

    return cut


def _keyed(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a key that only equal texts share: such rows lose the same bytes."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", data.alias("data"), *([F.struct(*carried).alias("carried")] if carried else [])).select(
        "*", F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.xxhash64("data").alias("hash")
    )


def repeated_stretches(docs: DataFrame, length: int = 200, sorted_segments: int = SORTED_SEGMENTS) -> DataFrame:
    """Where repeated windows start: ``id, hash, at, windows`` (first start and number of starts)."""
    stretch = ["id", "hash", "at", "windows"]
    scanned = materialize(
        _keyed(docs)
        .where(F.octet_length("data") >= length)
        .select("id", "hash", "data")
        .mapInPandas(
            _scan(length),
            "id long, hash long, at long, windows long, to_anchor int, copies long, anchor long, digest long",
        ),
        "segments",
    )
    found = scanned.where("anchor is not null")
    anchors = materialize(  # a table of its own, so that the join below can split an anchor with very many rows
        found.groupBy("anchor")
        .agg(F.sum("copies").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("differ")),
        "repeated-anchors",
    )
    shared = materialize(found.join(anchors, "anchor"), "matching-segments")
    known = materialize(scanned.where("anchor is null").select(stretch), "known-stretches")
    release(scanned, anchors)

    contents = materialize(
        shared.where("differ")
        .groupBy("anchor", "digest")
        .agg(F.sum("copies").alias("n"), F.min(F.struct("id", "hash", "at", "windows", "to_anchor")).alias("one"))
        .select("anchor", "digest", "n", "one.*"),
        "segment-contents",
    )
    equal = shared.join(contents.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select(stretch)
    crowded = contents.groupBy("anchor").count().where(F.col("count") > sorted_segments).select("anchor", F.lit(True).alias("crowded"))
    texts = _keyed(docs).select("id", "hash", "data")
    cut = F.substring("data", (F.col("at") + 1).cast("int"), (F.col("windows") + length - 1).cast("int"))
    partial = materialize(
        contents.join(crowded, "anchor", "left")
        .join(texts, ["id", "hash"])
        .select("anchor", "crowded", "to_anchor", *stretch, cut.alias("segment")),
        "partial-segments",
    )
    induced = (
        partial.where("crowded is null")
        .select("anchor", "to_anchor", *stretch, "segment")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_sort(length), "id long, hash long, at long, windows long")
    )
    single = partial.where("crowded").select("anchor", "id", "hash", "at", "segment", F.explode(F.expr("sequence(0L, windows - 1)")).alias("i"))
    single = single.select(
        "id", "hash", (F.col("at") + F.col("i")).alias("at"), F.lit(1).cast("long").alias("windows"),
        F.xxhash64("anchor", F.substring("segment", (F.col("i") + 1).cast("int"), F.lit(length))).alias("window"),
    )
    split = single.join(single.groupBy("window").count().where(F.col("count") > 1).select("window"), "window").select(stretch)
    return known.unionByName(shared.where("not differ").select(stretch)).unionByName(equal).unionByName(induced).unionByName(split)


def remove_repeats(
    docs: DataFrame, length: int = 200, carried: tuple[str, ...] = (), whole_characters: bool = False
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere in ``docs``.

    Returns a row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``kept_bytes``, the remaining
    bytes put together.  Texts count as UTF-8 bytes, and a null text is
    empty.  Matches never go from one row into another; repeated rows match
    each other.  Other columns are ignored but for those named in
    ``carried``, which come along in a struct of that name.  With
    ``whole_characters``, a character that a cut goes through goes as a
    whole, so that ``kept_bytes`` is text again.
    """
    packed = F.shiftleft("at", 31) + F.col("windows")
    stretches = repeated_stretches(docs, length).groupBy("id", "hash").agg(F.collect_list(packed).alias("stretches"))
    more = ["carried"] if carried else []
    cut = _keyed(docs, carried).join(stretches, ["id", "hash"], "left").select(
        "doc_id", *more, F.octet_length("data").cast("long").alias("n_bytes"), _without(length, whole_characters)("data", "stretches").alias("cut")
    )
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("cut.kept")).alias("n_removed"),
        "cut.n_spans",
        F.col("cut.kept").alias("kept_bytes"),
        *more,
    )
