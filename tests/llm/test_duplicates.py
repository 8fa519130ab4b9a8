"""Exact and near duplicates and repeated strings against brute force."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ratewise.llm import exact, hamming, suffixes
from ratewise.llm.components import components
from ratewise.llm.simhash import near_duplicates, simhash


def order(doc_id):
    return doc_id is None, doc_id or 0


@pytest.mark.parametrize("options", [{}, {"primes": (3, 2)}, {"part_bytes": 100, "chunk_bytes": 64}])
def test_exact_duplicates(docs, texts, options):
    """Small primes force collisions; small parts and chunks take the path of huge texts."""
    same = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = {}
    for doc_id, text in texts:
        groups.setdefault(same(text), []).append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        ids.sort(key=order)
        for i, doc_id in enumerate(ids):
            expected[doc_id, ids[0], len(ids), i == 0, sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact.exact_duplicates(docs, **options).collect())) == expected


def test_fingerprints_compose():
    data = bytes(range(256)) * 700
    for prime in exact.PRIMES:
        for cut in (0, 1, 65536, 70001):
            parts = exact.fingerprint(data[:cut], prime), exact.fingerprint(data[cut:], prime)
            assert exact.combine(*parts, len(data) - cut, prime) == exact.fingerprint(data, prime)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    found = near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["fingerprint"]) for r in found) == Counter((i, f"{plain_simhash(t):016x}") for i, t in texts)
    prints = [(i, plain_simhash(t)) for i, t in texts]
    for row in found:
        reached, new = set(), {int(row["fingerprint"], 16)}
        while new:
            reached |= new
            new = {p for _, p in prints if any((p ^ q).bit_count() <= 3 for q in new)} - reached
        assert row["component_id"] == min((i for i, p in prints if p in reached and i is not None), default=None)


def connected(n, pairs):
    root = list(range(n))
    for _ in range(n):
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root


@pytest.mark.parametrize("shard_size", [64, 1 << 15])
def test_tree_links_all_near_fingerprints(spark, monkeypatch, shard_size):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 60, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (60, 12, 2)).astype(np.uint64)
    values = np.unique(np.append(centres, (centres[:, None] ^ np.bitwise_or.reduce(flips, axis=2)).ravel()))
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3).tolist()
    monkeypatch.setattr(hamming, "SHARD_SIZE", shard_size)
    monkeypatch.setattr(hamming, "LEAF_SIZE", 16)
    rows = [(int(v), i) for i, v in enumerate(values.view(np.int64))]
    links = hamming.near_links(spark.createDataFrame(rows, "fingerprint long, node long"), len(rows), 3)
    pairs = [tuple(r) for r in links.collect()]
    assert all((int(values[a]) ^ int(values[b])).bit_count() <= 3 for a, b in pairs)
    assert connected(len(values), pairs) == connected(len(values), near)


def test_large_and_repeated_ids_have_components(spark):
    same, other = " ".join(map(str, range(400))), " ".join(map(str, range(1000, 1400)))
    rows = [((1 << 63) - 1, same), ((1 << 62) + 5, same), (7, other), (7, "something else"), (-3, other)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [
        (-3, -3), (7, -3), (7, 7), ((1 << 62) + 5, (1 << 62) + 5), ((1 << 63) - 1, (1 << 62) + 5)
    ]


def test_trees_copy_few_fingerprints():
    values = np.random.default_rng(8).integers(0, 1 << 63, 1 << 16, np.uint64)
    copies, largest = 0, 0
    for half in hamming.HALVES:
        own = half(values)
        tree = hamming.build_tree(np.unique(own[::4]), 8)
        for _, rows, _ in hamming.route(tree, own, np.ones(len(own), bool), np.arange(len(own)), 1):
            copies, largest = copies + len(rows), max(largest, len(rows))
    assert copies < 14 * len(values) and largest < len(values) / 12


def test_components_of_chain_hub_and_repeats(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def without_repeats(texts, length):
    data = [(text or "").encode() for text in texts]
    starts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield len(d), int(gone.sum()), spans, np.frombuffer(d, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("sorted_segments", [2, 1 << 16])
def test_repeated_strings(docs, texts, monkeypatch, sorted_segments):
    monkeypatch.setattr(suffixes.repeated_stretches, "__defaults__", (200, sorted_segments))
    found = suffixes.remove_repeats(docs, 200).collect()
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    expected = Counter((i, *row) for (i, _), row in zip(texts, without_repeats([t for _, t in texts], 200)))
    assert Counter(tuple(bytes(r[c]) if c == "kept_bytes" else r[c] for c in columns) for r in found) == expected


def test_cuts_spare_no_half_characters(spark):
    # Made up: the repeated bytes start and end inside characters.
    docs = spark.createDataFrame([(1, "aé" + "x" * 198 + "ü"), (2, "bĩ" + "x" * 198 + "ý")], "doc_id long, text string")
    assert "é".encode()[1:] == "ĩ".encode()[1:]
    kept = {r["doc_id"]: bytes(r["kept_bytes"]).decode() for r in suffixes.remove_repeats(docs, whole_characters=True).collect()}
    assert kept == {1: "a", 2: "b"}


def test_empty_tables(no_docs):
    assert exact.exact_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0
    assert suffixes.remove_repeats(no_docs).count() == 0
