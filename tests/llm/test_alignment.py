"""Token alignment against one that encodes whole texts and tries all pairs of tokens."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.llm import alignment, jobs


def spans(tokens):
    at, out = 0, []
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def plain_alignment(folder, text):
    """Groups as text and all overlapping pairs of ids; None without tokens."""
    if not text:
        return None
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    value = alignment.byte_values()
    a = [(i, bytes(value[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in b_side.encode(text):
        piece = b_side.id_to_piece(i)
        b.append((i, bytes.fromhex(piece[3:5]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()))
    if {b"".join(data for _, data in side) for side in (a, b)} != {(" " + text).encode()}:
        return None
    a, b = spans(a), spans(b)
    links = [(i, j) for i, start, end in a for j, other, stop in b if start < stop and other < end]
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = [
        "|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
        for low, high in zip([0, *cuts], cuts)
    ]
    return ";".join(groups), links, len(a), len(b), len(groups)


ODD = ["a  b ", "  a", "a\n b\t c\n", "\n\nab\n\n\n c ", " ", "\n", "é漢字🙂 ab漢", "▁a b", "</s> <0x41> <|endoftext|>", "a\x1c b  c\r\n"]


@pytest.fixture(scope="module")
def written(spark, docs, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("aligned"))
    short = docs.withColumn("text", F.substring("text", 1, 900))
    more = spark.createDataFrame([(100 + i, text) for i, text in enumerate(ODD)], "doc_id long, text string")
    short.unionByName(more, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    return folder, [(i, text and text[:900]) for i, text in texts] + [(100 + i, text) for i, text in enumerate(ODD)]


def test_job_equals_plain_alignment(spark, written, tokenizer_dir):
    folder, rows = written
    plain = [(i, plain_alignment(tokenizer_dir, text)) for i, text in rows]
    docs_of = Counter(pair for _, found in plain if found for pair in set(found[1]))
    highest = {}
    for (a, _), n in docs_of.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = []
    for doc_id, found in plain:
        if not found:
            expected.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        groups, links, n_a, n_b, n_groups = found
        n_best = sum(docs_of[pair] == highest[pair[0]] for pair in links)
        digest = hashlib.sha256(groups.encode()).hexdigest()
        expected.append((doc_id, n_a, n_b, n_groups, len(links), n_best, sum(docs_of[pair] for pair in links), digest))
    found = [tuple(row) for row in jobs.align_tokenizers_job(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_chunks_and_empty_table(spark, docs, tokenizer_dir, written):
    files = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = spark.read.parquet(f"{written[0]}/documents.parquet")
    chunks = [alignment.align_documents(rows, *files, chunk_chars=size).collect() for size in (1, 1 << 22)]
    assert sorted(chunks[0], key=repr) == sorted(chunks[1], key=repr)
    assert alignment.align_documents(docs.where("false"), *files).collect() == []
