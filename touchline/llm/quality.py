"""Quality classifier: regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics of its text.
Both classes get a Gaussian whose covariance is shrunk towards the pooled one
and towards a multiple of the identity.  The score is the logistic function of
the difference of the two log densities, found from Mahalanobis distances with
Cholesky factors that are computed once.

The moments of the classes are sums over all labelled rows, so nothing is
sampled and the driver receives a fixed number of figures.

Defined results: a NULL or empty text has the statistics of an empty text and
gets a score like any other.  A document labelled more than once counts with
its lowest quality.  If a class has no training rows, every score is the share
of good documents among the labelled ones (0.5 without any).  Only `doc_id` and
`text` are read from the documents, whatever else they hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import chunks, id_remainder, in_small_parts, keep_rows, materialise, read_table, texts_as_bytes

THRESHOLD = 0.3
POOLED = 0.1
SPHERICAL = 0.01

# Byte classes of the statistics.
UPPER, LOWER, DIGIT, SPACE, SENTENCE, OTHER, LINE, HIGH = range(8)


def _classes() -> np.ndarray:
    table = np.full(256, OTHER, dtype=np.uint8)
    table[128:] = HIGH
    table[65:91], table[97:123], table[48:58] = UPPER, LOWER, DIGIT
    table[[9, 11, 12, 13, 32]], table[10] = SPACE, LINE
    table[[ord(c) for c in ".,;:'\"-()?"]] = SENTENCE
    return table


_CLASS = _classes()
STATISTICS = 11


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of transformed statistics per text."""
    out = np.zeros((len(texts), STATISTICS), dtype=np.float64)
    for i, text in enumerate(texts):
        n = np.bincount(_CLASS[np.frombuffer(text, dtype=np.uint8)], minlength=8)
        words = text.split()
        repeats = sum(map(bytes.__eq__, words, words[1:]))
        letters = n[UPPER] + n[LOWER] + n[HIGH]
        # The added constants are about what 100 bytes of ordinary prose hold, so
        # that a few words cannot look extreme.
        out[i] = (
            np.log(len(text) + 100),
            np.log((n[UPPER] + 3) / (letters + 100)),
            np.log((n[DIGIT] + 1) / (len(text) + 100)),
            np.log((n[OTHER] + 0.2) / (len(text) + 100)),
            np.log((n[SENTENCE] + 3) / (len(text) + 100)),
            np.log((n[LINE] + 0.3) / (len(text) + 100)),
            np.log((letters + 100) / (len(words) + 20)),
            np.log((repeats + 0.5) / (len(words) + 20)),
            np.log(len(set(words)) + 20) / np.log(len(words) + 20),
            np.log((n[UPPER] + 3) / (text.count(b". ") + text.count(b".\n") + 3)),
            np.log((n[HIGH] + 1) / (len(text) + 100)),
        )
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    def measure(batches):
        for b in batches:
            texts = texts_as_bytes(b.column("text"))
            rows = [statistics(texts[lo:hi]) for lo, hi in chunks(texts)]
            flat = pa.array(np.concatenate(rows).ravel() if rows else np.zeros(0))
            stats = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * STATISTICS, flat)
            yield pa.RecordBatch.from_arrays([b.column("doc_id").cast(pa.int64()), stats], ["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(in_small_parts(measure), "doc_id long, stats array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


@dataclass
class Discriminant:
    prior: float
    means: list[np.ndarray]
    whiten: list[np.ndarray]  # inverse Cholesky factors of the shrunken covariances
    log_det: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.means:
            return np.full(len(x), self.prior)
        density = [-0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) - 0.5 * d for m, w, d in zip(self.means, self.whiten, self.log_det)]
        odds = density[1] - density[0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def fit(stats: DataFrame, labels: DataFrame, pooled: float = POOLED, spherical: float = SPHERICAL) -> Discriminant:
    """Fit on the rows of `stats` that `labels` (doc_id, quality) marks 0 or 1."""
    marks = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))

    def moments(batches):
        sums = np.zeros((2, 1 + STATISTICS + STATISTICS**2))
        for b in batches:
            x, y = _matrix(b.column("stats")), b.column("quality").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[y == k]
                sums[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        place = np.arange(sums.size, dtype=np.int32)
        yield pa.RecordBatch.from_pydict({"place": pa.array(place), "value": pa.array(sums.ravel())})

    rows = stats.join(marks, "doc_id").select("stats", "quality").mapInArrow(moments, "place int, value double")
    total = np.zeros(2 * (1 + STATISTICS + STATISTICS**2))
    for r in rows.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[r["place"]] = r["value"]
    total = total.reshape(2, -1)
    n = total[:, 0]
    prior = float(n[1] / n.sum()) if n.sum() else 0.5
    if n.min() < 1:
        return Discriminant(prior, [], [], [])
    means = total[:, 1 : 1 + STATISTICS] / n[:, None]
    scatter = total[:, 1 + STATISTICS :].reshape(2, STATISTICS, STATISTICS) - n[:, None, None] * means[:, :, None] * means[:, None, :]
    common = scatter.sum(axis=0) / n.sum()
    whiten, log_det = [], []
    for k in (0, 1):
        cov = (1 - pooled) * scatter[k] / n[k] + pooled * common
        cov = (1 - spherical) * cov + spherical * (np.trace(common) / STATISTICS + 1e-6) * np.eye(STATISTICS)
        factor = np.linalg.cholesky(cov)
        whiten.append(np.linalg.inv(factor))
        log_det.append(2 * float(np.log(np.diag(factor)).sum()))
    return Discriminant(prior, list(means), whiten, log_det)


def score(stats: DataFrame, model: Discriminant) -> DataFrame:
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def apply(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(shared.value.score(_matrix(b.column("stats"))))], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(apply, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Discriminant, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, whole rows, that score at least `threshold`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def good(batch: pa.RecordBatch) -> np.ndarray:
        texts = texts_as_bytes(batch.column("text"))
        return np.concatenate([shared.value.score(statistics(texts[lo:hi])) for lo, hi in chunks(texts)]) >= threshold

    return keep_rows(docs, good)


def _held_out(table: DataFrame):
    return F.coalesce(id_remainder(table["doc_id"], 5) == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out, so
    that the classifier can be judged on it."""
    stats = materialise(document_statistics(read_table(spark, folder, "documents")))
    labels = read_table(spark, folder, "labels")
    scored = score(stats, fit(stats, labels.filter(~_held_out(labels))))
    return scored.select("doc_id", _held_out(scored).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
