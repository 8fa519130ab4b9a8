"""Token ids against the tokenizers library, packing laws, and the length histogram against plain sums."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.llm import bpe, lengths, packing


def ids_of(value):
    return np.frombuffer(value, "<u4").tolist()


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def reference(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_and_round_trip(docs, ranks, reference):
    encoded = docs.select("text", bpe.encode(F.col("text"), ranks).alias("ids"))
    for row in encoded.withColumn("back", bpe.decode(F.col("ids"), ranks)).collect():
        assert ids_of(row["ids"]) == reference(row["text"])
        assert bytes(row["back"]) == (row["text"] or "").encode()


@pytest.mark.parametrize("piece_chars", [1, 7, 100])
def test_cut_texts_have_the_ids_of_whole_ones(texts, ranks, piece_chars):
    encoding = bpe.load_encoding(ranks)
    assert isinstance(encoding, tiktoken.Encoding)
    runs = [f"a{blank * n}{after}" for blank in (" ", "\n", " \t") for n in (1, 2, 8, 300) for after in ("", "b", ".", "\xa0c")]
    for text in [text for _, text in texts] + runs:
        assert bpe.encode_text(encoding, text, piece_chars) == bpe.encode_text(encoding, text, 1 << 30)


@pytest.mark.parametrize("run", [" ", "\n", "\t \n", "a", "#", "é"])
def test_very_long_runs(ranks, run):
    encoding, text = bpe.load_encoding(ranks), run * (3_000_000 // len(run)) + "end"
    assert encoding.decode_bytes(ids_of(bpe.encode_text(encoding, text))) == text.encode()


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packing(docs, texts, ranks, reference, capacity):
    placed = packing.best_fit(packing.token_pieces(docs, ranks, capacity), capacity).collect()
    by_sequence = defaultdict(list)
    for row in placed:
        by_sequence[row["sequence_id"]].append(row)
        assert row["piece"] == 0 or row["length"] == capacity
    for rows in by_sequence.values():
        at = 0
        for row in sorted(rows, key=lambda row: row["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= capacity
    lengths_ = [len(reference(text)) + 1 for _, text in texts]
    assert sum(row["length"] for row in placed) == sum(lengths_)
    own = sorted((r for r in placed if r["doc_id"] == 7), key=lambda r: r["piece"])
    assert [i for row in own for i in ids_of(row["ids"])] == reference(texts[6][1]) + [0]
    assert [row["start"] for row in own] == [sum(r["length"] for r in own[:i]) for i in range(len(own))]


def best_fit_decreasing(pieces, capacity):
    gaps = []
    for piece in sorted(pieces, reverse=True):
        fitting = [i for i, gap in enumerate(gaps) if gap >= piece]
        if fitting:
            gaps[min(fitting, key=gaps.__getitem__)] -= piece
        else:
            gaps.append(capacity - piece)
    return len(gaps)


@pytest.mark.parametrize("seed", range(5))
def test_sweeps_need_as_many_sequences_as_one_by_one(seed):
    pieces = np.random.default_rng(seed).integers(1, 65, 700).tolist()
    runs = sorted(Counter(pieces).items(), reverse=True)
    moves = packing.sweep(runs, 64)
    ends = np.append(moves[1:, 0], len(pieces))
    opened = max(sequence + end - rank for (rank, sequence, _), end in zip(moves, ends))
    assert opened == best_fit_decreasing(pieces, 64)


def test_sequences_hold_all_tokens(docs, no_docs, ranks):
    placed = packing.best_fit(packing.token_pieces(docs, ranks, 64), 64)
    for row in packing.sequences(placed).collect():
        assert len(row["ids"]) == 4 * row["n_tokens"] <= 256 and len(row["offsets"]) == len(row["doc_ids"])
    assert packing.best_fit(packing.token_pieces(no_docs, ranks)).count() == 0


def test_context_limits(spark):
    values = [3, 3, 5, 9000, 9000, 9001, 1, 0, None]
    table = spark.createDataFrame([(v,) for v in values], "n long")
    limits = lengths.context_limits(lengths.length_histogram(table, F.col("n"))).cache()
    known = [v or 0 for v in values]
    for row in limits.collect():
        limit = row["length"]
        assert row["n_documents"] == known.count(limit)
        assert row["documents_over"] == sum(v > limit for v in known)
        assert row["tokens_over"] == sum(v for v in known if v > limit)
        assert row["tokens_total"] == sum(known)
        assert row["tokens_truncated"] == sum(min(v, limit) for v in known)
        assert row["share_within"] == pytest.approx(sum(v <= limit for v in known) / len(known))
    for limit in (0, 4, 100, 9000, 20000):
        assert lengths.truncated_total(limits, limit).first()[0] == sum(min(v, limit) for v in known)
    assert lengths.length_quantile(limits, 0.5).first()[0] == 3
    assert lengths.context_limits(lengths.length_histogram(table.where("false"), F.col("n"))).count() == 0
