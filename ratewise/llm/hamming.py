"""Links between 64-bit fingerprints that differ in few bits, by vantage-point trees.

A vantage point splits fingerprints into those within a radius of it and
those beyond.  By the triangle inequality, a fingerprint beyond the radius
can only have a near one within it if it lies close to the boundary, so only
those near the boundary are also looked up on the other side.

Two trees deal fingerprints to shards, one by the upper and one by the lower
half of their bits: one half of a near pair differs in at most half of the
bits allowed, so boundaries are narrow.  Each shard goes on splitting by
itself and compares whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fingerprints per shard at which the upper tree stops, and per leaf inside a shard.
SHARD_SIZE = 1 << 15
LEAF_SIZE = 128

#: The dealing trees are built from about this many fingerprints, or one in ``SAMPLED`` where that is more.  The
#: sample decides where fingerprints go, not which are compared.
TREE_SAMPLE = 1 << 16
SAMPLED = 1 << 10

_CELLS = 1 << 22

HALVES = (lambda values: values >> np.uint64(32), lambda values: values & np.uint64(0xFFFFFFFF))


def distance(values: np.ndarray, other: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ other)


def vantage_point(values: np.ndarray) -> tuple[np.uint64, int] | None:
    """A point and the radius that splits ``values`` most evenly, or None if no point tells them apart."""
    best = None
    for point in values[np.linspace(0, len(values) - 1, 8).astype(int)]:
        counts = np.cumsum(np.bincount(distance(values, point), minlength=65))
        radius = int(np.argmin(np.abs(counts - len(values) / 2)))
        uneven = abs(int(counts[radius]) - len(values) / 2)
        if 0 < counts[radius] < len(values) and (best is None or uneven < best[0]):
            best = uneven, point, radius
    return best and best[1:]


def build_tree(values: np.ndarray, depth: int, first: int = 0):
    """Nested ``(point, radius, within, beyond)`` down to shard numbers."""
    if depth == 0 or len(values) < 2 or (split := vantage_point(values)) is None:
        return first
    point, radius = split
    within = distance(values, point) <= radius
    half = 1 << (depth - 1)
    return point, radius, build_tree(values[within], depth - 1, first), build_tree(values[~within], depth - 1, first + half)


def descend(point: np.uint64, radius: int, values: np.ndarray, own: np.ndarray, bits: int):
    """Which rows go within and beyond the radius, and which of those belong there.

    ``own`` rows belong to one side only and visit the inner side if near
    the boundary; visitors go wherever a near fingerprint can belong.
    """
    d = distance(values, point).astype(np.int16)
    inner = own & (d <= radius)
    outer = own & (d > radius)
    return (d <= radius + bits, inner), (outer | (~own & (d + bits > radius)), outer)


def route(tree, values: np.ndarray, own: np.ndarray, rows: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, rows, own)`` for all shards that the values must go to."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows, own
        return
    point, radius, *children = tree
    for child, (there, belongs) in zip(children, descend(point, radius, values[rows], own, bits)):
        yield from route(child, values, belongs[there], rows[there], bits)


def _spread(values: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of the links among ``values``, for leaves where nearly all are linked."""
    left = np.arange(len(values))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            near = distance(values[left], values[node]) <= bits
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), node), found
                frontier.extend(found)


def _leaf_links(values: np.ndarray, own: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    mine = np.flatnonzero(own)
    step = max(1, _CELLS // len(values))
    found, total = [], 0
    for start in range(0, len(mine), step):
        block = mine[start : start + step]
        a, b = np.nonzero(np.bitwise_count(values[block][:, None] ^ values[None, :]) <= bits)
        real = block[a] != b
        found.append((block[a[real]], b[real]))
        total += int(real.sum())
        if total > 16 * len(values):
            yield from _spread(values, bits)
            return
    yield from found


def shard_links(values: np.ndarray, own: np.ndarray, bits: int, rows: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``values`` that connect all near fingerprints, at least one of each pair being ``own``."""
    rows = np.arange(len(values)) if rows is None else rows
    here, belongs = values[rows], own
    if not belongs.any() or len(rows) < 2:
        return
    split = vantage_point(here[belongs]) if belongs.sum() > LEAF_SIZE else None
    if split is None:
        for a, b in _leaf_links(here, belongs, bits):
            yield rows[a], rows[b]
        return
    for there, mine in descend(*split, here, belongs, bits):
        yield from shard_links(values, mine[there], bits, rows[there])


def near_links(prints: DataFrame, n_prints: int, bits: int) -> DataFrame:
    """Links ``a, b`` between the nodes of fingerprints that differ in at most ``bits`` bits.

    ``prints`` has distinct longs ``fingerprint`` and their longs ``node``.
    Not every near pair is listed: where very many are near each other, only
    enough links to connect them are.
    """
    shards = max(0, int(np.ceil(np.log2(max(1, n_prints / SHARD_SIZE)))))
    every = min(max(1, n_prints // TREE_SAMPLE), SAMPLED)
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).select("fingerprint").toPandas() if shards else None
    seen = sample["fingerprint"].to_numpy(np.int64).view(np.uint64) if shards else np.zeros(0, np.uint64)
    trees = [build_tree(np.unique(half(seen)), shards) for half in HALVES]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            every_row = np.ones(len(values), bool), np.arange(len(values))
            for side, (tree, half) in enumerate(zip(trees, HALVES if shards else HALVES[:1])):
                for shard, rows, own in route(tree, half(values), *every_row, bits // 2):
                    yield batch.iloc[rows].assign(shard=2 * shard + side, own=own)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        node = shard["node"].to_numpy(np.int64)
        pairs = [(node[a], node[b]) for a, b in shard_links(values, shard["own"].to_numpy(bool), bits)]
        a, b = map(np.concatenate, zip(*pairs)) if pairs else (node[:0], node[:0])
        return pd.DataFrame({"a": a, "b": b})

    dealt = prints.select("fingerprint", "node").mapInPandas(deal, "fingerprint long, node long, shard int, own boolean")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")
