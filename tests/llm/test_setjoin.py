"""Similar shingle sets against a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm.setjoin import TOKENS, minwise_values, shingle_set, similar_sets, sketch, small_nodes


def plain_groups(rows):
    """``(doc_id, n_shingles, component_id, kept)`` of every row, from all pairs."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for blank in "\t\n\x0b\x0c\r":
            words = words.replace(blank, " ")
        words = [word for word in words.split(" ") if word]
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else set(map(tuple, [words] if words else [])))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for (doc_id, _), own, g in zip(rows, sets, group):
        ids = [i for (i, _), other in zip(rows, group) if other == g and i is not None]
        component = min(ids, default=None)
        out.append((doc_id, len(own), component, doc_id == component))
    return out


def edited_copies(draw, n, words=60, first=0):
    """Made-up copies of one text with 0 to 9 words changed, so that similarities lie on both sides of the limit."""
    base = [f"w{draw.randrange(400)}" for _ in range(words)]
    for i in range(n):
        copy = list(base)
        for _ in range(draw.randrange(10)):
            copy[draw.randrange(words)] = f"x{draw.randrange(1000)}"
        yield first + i, " ".join(copy)


@pytest.mark.parametrize("sizes", [{}, {"node_sets": 8, "trees": 24}, {"task_shingles": 700}])
def test_groups_equal_those_of_all_pairs(spark, texts, sizes):
    draw = random.Random(3)
    rows = list(texts) + list(edited_copies(draw, 150, first=1000)) + list(edited_copies(draw, 40, 9, first=2000))
    rows += [(5000 - i, " ".join(f"v{i}" for i in range(k, k + 30))) for i, k in enumerate(range(0, 90, 3))]  # a long chain
    rows += [(6000, "One"), (6001, "one"), (6002, "one two"), (1 << 62, "One  TWO"), (6003, "É é"), (6004, "é é")]
    docs = spark.createDataFrame([(*row, 1, "n") for row in rows], "doc_id long, text string, id int, component string")
    found = [tuple(row) for row in similar_sets(docs, **sizes).collect()]
    assert sorted(found, key=repr) == sorted(plain_groups(rows), key=repr)


def test_no_rows(no_docs):
    assert similar_sets(no_docs).collect() == []


def test_sketches_tell_the_similarity():
    draw = np.random.default_rng(5)
    for common in (3, 100, 5000):
        shared, a, b = (draw.integers(0, 1 << 63, n, np.uint64) for n in (common * 8, common, common))
        bits = [np.frombuffer(sketch(minwise_values(np.append(shared, own))), np.uint8) for own in (a, b)]
        assert 0.04 < np.bitwise_count(bits[0] ^ bits[1]).sum() / 512 < 0.17  # 0.1 expected at a similarity of 0.8


def test_shingles():
    assert shingle_set("A b\tA  b") == {b"a b", b"b a"}
    assert shingle_set(" X ") == {b"x"} and shingle_set(None) == shingle_set(" ") == set()


def test_sets_that_no_branch_parts_all_meet(spark):
    same = F.lit(bytes(4 * TOKENS))  # every set follows the same tokens
    sets = spark.range(600).select("id", F.lit(b"").alias("sketch"), same.alias("tokens"))
    met = set()
    for row in small_nodes(sets, trees=1, node_sets=4).groupBy("node").agg(F.collect_list("id").alias("ids")).collect():
        met.update((a, b) for a in row["ids"] for b in row["ids"] if a < b)
    assert len(met) == 600 * 599 // 2
