"""Clusters of integer vectors against a plain search over all centroids."""

import hashlib
import math
import random

import numpy as np
import pytest

from ratewise.llm import jobs
from ratewise.llm.centroids import SIZE, nearest, transform


def test_transform_keeps_distances():
    rows = np.random.default_rng(1).integers(-99, 99, (2, SIZE))
    a, b = transform(rows)
    assert ((a - b) ** 2).sum() == SIZE * ((rows[0] - rows[1]) ** 2).sum()
    assert transform(np.full((1, SIZE), 3))[0].tolist() == [3 * SIZE] + [0] * (SIZE - 1)


@pytest.mark.parametrize("size", [3, 40, 1 << 26])
def test_nearest_equals_a_search_of_all_centroids(size):
    draw = np.random.default_rng(size)
    vectors, centroids = draw.integers(-size, size, (300, SIZE)), draw.integers(-size, size, (16, SIZE))
    centroids[9] = centroids[2]  # a tie
    vectors[:40] = centroids[draw.integers(0, 16, 40)]
    exact = ((vectors.astype(object)[:, None] - centroids.astype(object)[None]) ** 2).sum(axis=2)
    numbers, distances = nearest(vectors, centroids)
    assert numbers.tolist() == [row.tolist().index(min(row)) for row in exact]
    assert distances.tolist() == exact.min(axis=1).tolist()


def plain_clusters(rows: dict[int, list[float]], k=16, rounds=3):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows.items()}
    ids = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [whole[i] for i in ids]

    def deal():
        apart = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in whole.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in apart.items()}

    for _ in range(rounds):
        groups = {}
        for i, (number, _) in deal().items():
            groups.setdefault(number, []).append(whole[i])
        for number, members in groups.items():
            centroids[number] = [sum(column) // len(members) for column in zip(*members)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (number, distance, digests[number]) for i, (number, distance) in deal().items()}


def write(spark, path, rows):
    schema = "vec_id long, embedding array<float>, distance string, cluster int"
    spark.createDataFrame([(i, v, "other", 5) for i, v in rows], schema).write.parquet(f"{path}/embeddings.parquet")


def test_job_equals_plain_clusters(spark, tmp_path):
    random.seed(4)
    good = {i: [random.randrange(-64, 64) / 128 for _ in range(SIZE)] for i in range(200)}
    good |= {i: good[i - 200] for i in range(200, 260)}
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] * SIZE), (904, [float("nan")] * SIZE), (905, [float("-inf")] * SIZE)]
    write(spark, tmp_path, [*good.items(), *odd])
    found = jobs.vector_clusters_job(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == plain_clusters(good)
    for row in found:
        assert row.cluster_inertia == sum(r.distance for r in found if r.cluster == row.cluster)
        assert row.inertia == sum(r.distance for r in found)


def test_few_and_no_vectors(spark, tmp_path):
    write(spark, tmp_path / "few", [(1, [0.5] * SIZE), (2, [0.5] * SIZE), (None, [3e38] * SIZE)])
    assert [r.distance for r in jobs.vector_clusters_job(spark, str(tmp_path / "few")).collect()] == [0, 0, 0]
    write(spark, tmp_path / "none", [(1, None)])
    assert jobs.vector_clusters_job(spark, str(tmp_path / "none")).collect() == []
