"""Quality classifier: kernel ridge regression on document statistics.

Random Fourier features stand in for a Gaussian kernel, so the fit is a set
of normal equations that every partition sums for its own rows.  Isotonic
regression on held-back rows then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import materialize

#: Bytes whose shares of a text are statistics, one group each.
BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|",
    b"#*$%&<>", b"\"'()-:;", bytes(range(128, 256)),
)
_GROUP_OF = np.zeros((256, len(BYTE_GROUPS)))
for _i, _group in enumerate(BYTE_GROUPS):
    _GROUP_OF[list(_group), _i] = 1

N_STATISTICS = len(BYTE_GROUPS) + 9

#: Random features, the ridge penalty per row and the most partitions that sum normal equations.
N_FEATURES = 256
PENALTY = 1e-4
SUMMING_TASKS = 16


def statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text; all zero for a null or empty one."""
    out = np.zeros(N_STATISTICS)
    if not text:
        return out
    data = np.frombuffer(text.encode(), np.uint8)
    out[: len(BYTE_GROUPS)] = np.bincount(data, minlength=256) @ _GROUP_OF / len(data)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n = max(len(words), 1)
    distinct = len(set(words))
    out[len(BYTE_GROUPS) :] = (
        np.log1p(len(words)),
        len(text) / n,
        distinct / n,
        np.log1p(distinct) / np.log1p(n),
        sum(map(str.__eq__, words, words[1:])) / n,
        np.log1p(len(lines)),
        len(set(lines)) / max(len(lines), 1),
        np.log1p(n / max(len(lines), 1)),
        sum(line[-1] in ".!?\"'" for line in lines) / max(len(lines), 1),
    )
    return out


def text_statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts], dtype=object)

    return stats(text)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing function closest to ``labels``: pooled adjacent violators."""
    values, at = np.unique(scores, return_inverse=True)
    counts = np.bincount(at)
    blocks: list[list[float]] = []  # mean label, rows, sum of scores
    for score, label, n in zip(values, np.bincount(at, labels) / counts, counts):
        blocks.append([label, n, score * n])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            label, n, total = blocks.pop()
            before = blocks[-1]
            before[0] = (before[0] * before[1] + label * n) / (before[1] + n)
            before[1] += n
            before[2] += total
    return np.array([total / n for _, n, total in blocks]), np.array([label for label, _, _ in blocks])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    @staticmethod
    def features(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics; the same directions everywhere."""
        random = np.random.default_rng(7)
        width = rows.shape[1]
        directions = random.normal(size=(width, N_FEATURES)) / np.sqrt(width)
        phases = random.uniform(0, 2 * np.pi, N_FEATURES)
        waves = np.cos(np.clip((rows - mean) / scale, -6, 6) @ directions + phases)
        return np.column_stack((np.ones(len(rows)), waves * np.sqrt(2 / N_FEATURES)))

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows, self.mean, self.scale) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(rows), *self.knots), 0, 1)


def _partition_sums(rows: DataFrame, sums) -> np.ndarray:
    """Add up ``sums(statistics, labels)``, an array, over all partitions of ``rows``."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + sums(np.stack(batch["stats"]), batch["label"].to_numpy(float))
        if np.ndim(total):
            yield pd.DataFrame({"sums": [np.ascontiguousarray(total).tobytes()]})

    return sum(np.frombuffer(r["sums"]) for r in rows.mapInPandas(add, "sums binary").collect())


def fit_quality(labelled: DataFrame, max_rows: int = 200_000) -> QualityModel:
    """Fit on rows of ``stats`` (from :func:`text_statistics`) and ``label`` (0 or 1).

    About ``max_rows`` rows are used, picked by hash; a quarter of them only
    calibrates.  With no rows, every score is 0.5.
    """
    draw, part = (F.pmod(F.xxhash64("stats", F.lit(seed)), F.lit(1 << 30)) / (1 << 30) for seed in (5, 6))
    known = materialize(labelled.select("stats", "label", draw.alias("draw"), part.alias("part")), "labelled-statistics")
    sample = known.where(F.col("part") < max_rows / max(known.count(), 1)).coalesce(SUMMING_TASKS)
    fitting, calibrating = sample.where("draw < 0.75"), sample.where("draw >= 0.75").toPandas()
    moments = _partition_sums(fitting, lambda x, y: np.concatenate(([len(x)], x.sum(0), (x**2).sum(0))))
    if np.ndim(moments) == 0:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(N_FEATURES + 1), (np.zeros(1), np.full(1, 0.5)))
    rows, (first, second) = moments[0], moments[1:].reshape(2, -1) / moments[0]
    mean, scale = first, np.sqrt(np.maximum(second - first**2, 1e-8))

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = QualityModel.features(x, mean, scale)
        return np.column_stack((z.T @ z, z.T @ y)).ravel()

    sums = _partition_sums(fitting, normal_equations).reshape(N_FEATURES + 1, -1)
    weights = np.linalg.solve(sums[:, :-1] + PENALTY * rows * np.eye(len(sums)), sums[:, -1])
    model = QualityModel(mean, scale, weights, (np.zeros(1), np.full(1, float(weights[0]))))
    if not len(calibrating):
        return QualityModel(mean, scale, weights, (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    return QualityModel(mean, scale, weights, isotonic(model.raw(np.stack(calibrating["stats"])), calibrating["label"].to_numpy(float)))


def quality_score(stats: Column, model: QualityModel) -> Column:
    """Probability of label 1 from a column of statistics."""

    @F.pandas_udf("double")
    def scores(column: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(column)) if len(column) else [], dtype=float)

    return scores(stats)


def score_documents(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality``) names and add ``score`` to all.

    Returns the columns ``keep`` of ``docs`` (default: all) in a struct
    ``document`` beside ``score``.  Null and empty texts have a score like
    any other.  Labels without a ``doc_id`` or value are ignored; of repeated
    ones the largest counts.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = materialize(
        docs.select(F.struct("doc_id", *[c for c in keep or docs.columns if c != "doc_id"]).alias("document"), text_statistics(F.col("text")).alias("stats")), "document-statistics"
    )
    model = fit_quality(rows.select(F.col("document.doc_id").alias("doc_id"), "stats").join(known, "doc_id"))
    return rows.select("document", quality_score(F.col("stats"), model).alias("score"))
