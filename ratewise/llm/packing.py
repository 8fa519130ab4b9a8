"""Best-fit packing of documents into sequences of a fixed number of tokens.

Pieces are sorted by length across the cluster, longest first, so that pieces
of one length are neighbours and each has a rank among all.  Free places in
sequences are kept in runs too: so many sequences with so many tokens left.
A sweep then matches all pieces of one length at once with the smallest gap
that holds them.  If several pieces want the same gap, the one of lower rank
gets it and the others go on to the next.  Gaps shrink, and the sweep repeats
until every length is placed.  Sweeps work on runs, whose number depends on
the sequence length and not on the corpus; every task then looks up the
places of its own pieces by rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.bpe import encode_text, load_encoding
from ratewise.session import materialize

#: Documents tokenised at a time in a task; more would only take memory.
BATCH_ROWS = 1000


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise documents and cut those with more than ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids`` with ids as little-endian
    unsigned 32-bit integers.  ``end_id`` follows every document, so a null
    or empty text is one piece of one token.  Of a long document only the
    first piece may be shorter than ``capacity``.  Repeated rows are packed
    each by itself; columns other than ``doc_id`` and ``text`` are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(rank_file)
        for batch in (rows[i : i + BATCH_ROWS] for rows in batches for i in range(0, len(rows), BATCH_ROWS)):
            found: dict[str, list] = {"row": [], "piece": [], "start": [], "length": [], "ids": []}
            for row, text in enumerate(batch["text"]):
                ids = encode_text(encoding, text) + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    for name, value in zip(found, (row, piece, start, stop - start, ids[4 * start : 4 * stop])):
                        found[name].append(value)
            pieces = pd.DataFrame(found)
            pieces.insert(0, "doc_id", batch["doc_id"].array[pieces.pop("row").to_numpy(int)])
            yield pieces

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {doc_id}, piece int, start long, length long, ids binary"
    )


def sweep(lengths: Iterable[tuple[int, int]], capacity: int) -> np.ndarray:
    """Place runs of pieces ``(length, number)``, longest first, each into its best-fitting gap.

    Returns rows ``(rank, sequence, offset)``: from that rank on, pieces go
    one by one to that and the following sequences, at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    moves, rank, opened = [], 0, 0
    for length, left in lengths:
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                sequence, free = gaps[gap].pop()
                taken = min(left, free)
                if taken < free:
                    gaps[gap].append((sequence + taken, free - taken))
                elif not gaps[gap]:
                    del sizes[at]
            else:
                gap, sequence, taken = capacity, opened, max(1, left // (capacity // length))
                opened += taken
            moves.append((rank, sequence, capacity - gap))
            rank, left = rank + taken, left - taken
            if gap > length:
                if not gaps[gap - length]:
                    insort(sizes, gap - length)
                gaps[gap - length].append((sequence, taken))
    return np.array(moves, np.int64).reshape(-1, 3)


def best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` needs ``doc_id, piece, length``; ids and pieces only spread
    equal lengths over tasks, so they may repeat or be null.  Every sequence
    is filled without gaps from offset 0.  An empty table gives no rows.
    """
    order = [F.desc("length"), "doc_id", "piece"]
    stored = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    ranked = materialize(  # without the token ids, which need not be sorted
        stored.select("_row", "doc_id", "piece", "length")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("_row", "length", F.monotonically_increasing_id().alias("place")),
        "ranked-pieces",
    )
    runs = (
        ranked.groupBy(F.shiftright("place", 33).alias("part"), "length")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .orderBy("first")
        .toPandas()
    )
    first = runs["first"].to_numpy(np.int64)
    rank_of_first = (runs["n"].cumsum() - runs["n"]).to_numpy(np.int64)
    moves = sweep(zip(runs["length"].tolist(), runs["n"].tolist()), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def places(place: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, place, "right") - 1
        rank = rank_of_first[run] + place.to_numpy() - first[run]
        start, sequence, offset = moves[np.searchsorted(moves[:, 0], rank, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + rank - start, "offset": offset})

    placed = ranked.select("_row", places("place").alias("_at"))
    return stored.join(placed, "_row").select(*pieces.columns, "_at.sequence_id", "_at.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """Put placed pieces together: ``sequence_id, doc_ids, offsets, n_tokens, ids``, one row per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens")).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        "n_tokens",
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
    )
