"""Documents whose sets of word shingles are nearly the same, by chosen-path trees.

A tree starts from all distinct sets.  At each node, every set follows one of
its minwise tokens, picked by the node, to a child node.  Two sets pick the
same child as often as their similarity says, so similar ones stay together
while others part.  A node is split until it is small; then its sets are
compared exhaustively by short sketches.  Independent trees repeat this until
hardly any similar pair can have been parted in all of them.

Sketches only gather sets that may be similar.  Links are then confirmed on
full sets: each gathered group is searched again, with exact intersections.

Tables of sets and nodes grow with the corpus, so joins with them merge sorted
sides and never broadcast one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratewise.llm.components import components
from ratewise.session import materialize, release

#: A pair is parted in all trees with probability ``(1 - similarity ** depth) ** TREES``: 5 in a million at depth 2.
TREES = 12

#: Nodes up to this many sets are compared; larger ones branch, down to this depth.
NODE_SETS = 1 << 10
DEPTH = 4

#: Blocks of a node that is still larger at full depth, in times ``NODE_SETS``; every two blocks meet.
BLOCK_NODES = 32

#: Minwise values of a set: all give a bit to its sketch, the first ones are also tokens to branch by.
VALUES = 512
TOKENS = 128

#: Standard deviations by which the sketches of a pair at the limit may differ more than expected.
SPREAD = 4

#: Shingles that one task compares; groups with more are cut into blocks, and every two blocks meet.
TASK_SHINGLES = 1 << 22

_draw = np.random.default_rng(2018)
_FACTORS = _draw.integers(0, 1 << 31, VALUES, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _draw.integers(0, 1 << 32, VALUES, np.uint32)[:, None]


def shingle_set(text: str | None, words: int = 2) -> set[bytes]:
    """Distinct shingles of a text in lower case; with fewer words, all of them as one; without words, none."""
    found = (text or "").encode().lower().split()
    if len(found) < words:
        return {b" ".join(found)} if found else set()
    return set(map(b" ".join, zip(*(found[i:] for i in range(words)))))


def _hashes(shingles: set[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, shingles), np.uint64, len(shingles))


def minwise_values(hashes: np.ndarray) -> np.ndarray:
    """The smallest of a non-empty set's hashes under each of ``VALUES`` orders."""
    short = hashes.astype(np.uint32)[None, :]
    step = max(1, (1 << 18) // len(hashes))
    return np.concatenate(
        [(short * _FACTORS[i : i + step] + _OFFSETS[i : i + step]).min(axis=1) for i in range(0, VALUES, step)]
    )


def sketch(values: np.ndarray) -> bytes:
    """One bit of each minwise value."""
    mixed = (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return np.packbits((mixed ^ (mixed >> np.uint32(12))) >> np.uint32(31)).tobytes()


def signatures(text: Column, words: int) -> Column:
    """``n_shingles``, a digest of the whole set, its sketch and its tokens to branch by."""

    @F.pandas_udf("n_shingles long, digest binary, sketch binary, tokens binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, words)
            if shingles:
                values = minwise_values(_hashes(shingles))
                digest = sha256(b"\n".join(sorted(shingles))).digest()
                rows.append((len(shingles), digest, sketch(values), values[:TOKENS].tobytes()))
            else:
                rows.append((0, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "sketch", "tokens"])

    return sign(text)


def _forest(n: int, near) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all of ``n`` rows that chains of near pairs connect.

    ``near(row, others)`` tells which of ``others`` are near ``row``.  Every
    row is compared with all rows that no link has reached yet.
    """
    left = np.arange(n)
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            row = waiting.pop()
            reached = near(row, left)
            if reached.any():
                found, left = left[reached], left[~reached]
                yield row, found
                waiting.extend(found)


def _links(ids: np.ndarray, near) -> list[np.ndarray]:
    return [np.stack([np.full(len(found), ids[row]), ids[found]]) for row, found in _forest(len(ids), near)]


def _frame(links: list[np.ndarray]) -> pd.DataFrame:
    a, b = np.concatenate(links, axis=1) if links else np.empty((2, 0), np.int64)
    return pd.DataFrame({"a": a, "b": b})


def _branch(node: str) -> Column:
    """The child of ``node`` that a set belongs to, by the token that the node picks."""
    return F.expr(f"xxhash64({node}, substring(tokens, int(pmod({node}, {TOKENS})) * 4 + 1, 4))")


def small_nodes(sets: DataFrame, trees: int = TREES, node_sets: int = NODE_SETS, depth: int = DEPTH) -> DataFrame:
    """``node, id, sketch``: all sets (``id, sketch, tokens``) in the small nodes of each tree that hold more than one.

    Nodes that are still large at full depth hold sets that are very much
    alike, most of which the first comparisons reach.  They stay whole, or are
    cut into large blocks of which every two meet in a node, so that no pair
    of theirs is parted.
    """
    roots = F.explode(F.expr(f"transform(sequence(1, {trees}), i -> xxhash64(i))"))
    placed = sets.select("id", "sketch", "tokens", roots.alias("root")).select("id", "sketch", _branch("root").alias("node"))
    small = []
    for level in range(1, depth + 1):
        sizes = materialize(placed.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "node-sizes")
        small.append(placed.join(sizes.where(F.col("n") <= node_sets).hint("merge"), "node").select("node", "id", "sketch"))
        large = sizes.where(F.col("n") > node_sets)
        if large.isEmpty():
            break
        rest = placed.join(large, "node")
        if level == depth:
            blocks = rest.withColumn("blocks", F.expr(f"n div {BLOCK_NODES * node_sets} + 1")).withColumn("own", F.expr("pmod(xxhash64(id), blocks)"))
            pairs = blocks.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).where("own != other or blocks = 1")
            small.append(pairs.select(F.expr("xxhash64(node, least(own, other), greatest(own, other))").alias("node"), "id", "sketch"))
        else:
            of_set = materialize(rest.groupBy("id").agg(F.collect_list("node").alias("nodes")), "large-nodes")  # one node a tree
            again = sets.join(of_set.hint("merge"), "id").select("id", "sketch", "tokens", F.explode("nodes").alias("parent"))
            placed = again.select("id", "sketch", _branch("parent").alias("node"))
    out = small[0]
    for more in small[1:]:
        out = out.unionByName(more)
    return out


def _sketch_links(nodes: DataFrame, most_bits: int) -> DataFrame:
    """Links between sets of one node whose sketches differ in at most ``most_bits`` bits."""

    def compare(rows: pd.DataFrame) -> list[np.ndarray]:
        bits = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        ids, node = rows["id"].to_numpy(), rows["node"].to_numpy()
        cuts = np.flatnonzero(node[1:] != node[:-1]) + 1
        links = []
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
            if stop - start > 1:
                own = bits[start:stop]
                links += _links(ids[start:stop], lambda i, others: np.bitwise_count(own[others] ^ own[i]).sum(axis=1) <= most_bits)
        return links

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # rows of the last node, which may go on in the next batch
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            last = rows["node"] == rows["node"].iloc[-1]
            held = rows[last]
            yield _frame(compare(rows[~last]) if not last.all() else [])
        if held is not None:
            yield _frame(compare(held))

    return nodes.repartition("node").sortWithinPartitions("node").mapInPandas(search, "a long, b long")


def exact_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Links between sets of hashes whose intersection is at least ``percent`` of their union."""
    sizes = np.array(list(map(len, sets)))
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(flat.max() + 1, bool)
    kept = {"rows": np.arange(len(sets)), "flat": flat, "starts": starts}

    def near(row: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < len(kept["rows"]):  # drop the shingles of rows that were reached
            own = np.repeat(np.isin(kept["rows"], others), sizes[kept["rows"]])
            kept.update(rows=others, flat=kept["flat"][own], starts=np.cumsum(sizes[others]) - sizes[others])
        marked[flat[starts[row] : starts[row] + sizes[row]]] = True
        common = np.add.reduceat(marked[kept["flat"]], kept["starts"], dtype=np.int64)
        marked[flat[starts[row] : starts[row] + sizes[row]]] = False
        common = common[np.searchsorted(kept["rows"], others)]
        return 100 * common >= percent * (sizes[row] + sizes[others] - common)

    return _links(ids, near)


def _confirmed_links(groups: DataFrame, rows: DataFrame, words: int, percent: int, task_shingles: int) -> DataFrame:
    """Links on full sets within each group (``node, component``) of the ``rows`` that stand for them."""
    members = rows.join(groups.hint("merge"), F.col("row") == F.col("node"))
    members = materialize(members.select(F.col("row").alias("id"), "component", "text", "n_shingles"), "gathered-sets")
    blocks = members.groupBy("component").agg(F.expr(f"int(sum(n_shingles) div {task_shingles} + 1)").alias("blocks"))
    dealt = (
        members.join(blocks, "component")
        .withColumn("own", F.expr("int(pmod(xxhash64(id), blocks))"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .where("own != other or blocks = 1")
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "text")
    )

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        return _frame(exact_links(rows["id"].to_numpy(), [_hashes(shingle_set(text, words)) for text in rows["text"]], percent))

    return dealt.groupBy("component", "low", "high").applyInPandas(confirm, "a long, b long")


def similar_sets(
    docs: DataFrame,
    words: int = 2,
    percent: int = 80,
    trees: int = TREES,
    node_sets: int = NODE_SETS,
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """Group documents linked by shingle sets that have ``percent`` of their union in common.

    Returns a row per row of ``docs`` (``doc_id, text``): ``doc_id``,
    ``n_shingles``, ``component_id``, the smallest ``doc_id`` that links
    reach, and ``kept``, whether that is the row's own.  Texts that are null,
    empty or blank have no shingles and are linked with nothing.  Rows count
    by themselves, also where ids repeat.  Rows without a ``doc_id`` take part
    in links; a group of only such rows has a null ``component_id``, and all of
    them are kept.  Other columns are ignored.
    """
    rows = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", signatures(F.col("text"), words).alias("s")).select(
            "row", "doc_id", "text", "s.*"
        ),
        "shingle-sets",
    )
    distinct = materialize(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("id")), "distinct-sets")
    signed = rows.join(distinct.select("id").hint("merge"), F.col("row") == F.col("id"))
    signed = materialize(signed.select("id", "sketch", "tokens"), "signatures")
    likely = 1 - (1 + percent / 100) / 2  # expected share of differing bits at the limit
    most_bits = int(VALUES * likely + SPREAD * (VALUES * likely * (1 - likely)) ** 0.5)
    gathered = components(_sketch_links(small_nodes(signed, trees, node_sets), most_bits))
    groups = components(_confirmed_links(gathered, rows, words, percent, task_shingles))
    release(signed)
    classes = distinct.join(groups, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("class"))
    named = materialize(rows.select("row", "doc_id", "n_shingles", "digest").join(classes.hint("merge"), "digest", "left"), "set-classes")
    lowest = named.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("lowest"))
    found = named.join(lowest, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("lowest"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
