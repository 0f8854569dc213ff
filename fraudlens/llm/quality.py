"""Text quality by naive Bayes support vectors.

A text becomes a set of n-gram indicators. Each indicator is scaled by the log ratio of how often the two classes have
it, and a linear model with hinge loss is fitted to the scaled indicators by dual coordinate descent. A logistic curve
fitted to held-back rows of the sample turns its margins into scores between 0 and 1.

The indicators are words, word pairs, and triples of character classes together with how dense they are, which
tells tables, symbol noise, shouting and stuttering from prose in any language. The model is fitted in one task on at most
:data:`FIT_ROWS` labelled rows; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import read_table
from fraudlens.llm.text_hash import hashed_words, mix, shingle_hashes
from fraudlens.session import ship_package

FIT_ROWS = 8_000
FEATURES = 1 << 20
EPOCHS = 12
PENALTY = 1.0
SMOOTHING = 1.0
KEEP_SCORE = 0.3

#: Character classes: lower-case letters, capitals, digits, non-ASCII bytes; every other ASCII character is its own.
CLASSES = np.array([1 if 97 <= c < 123 else 2 if 65 <= c < 91 else 3 if 48 <= c < 58 else 4 if c > 127
                    else 5 + c % 59 for c in range(256)], dtype=np.uint32)


def _dense(counts: np.ndarray, total: int) -> np.ndarray:
    """Steps of a factor of four in how large a share of the text an n-gram makes up."""
    return np.clip(np.log2(counts * 4096.0 / max(total, 1)) / 2, 0, 7).astype(np.uint64)


def indicators(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The distinct n-gram features of each text, as numbers below :data:`FEATURES`."""
    for first, words, begins in hashed_words(texts):
        for k, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
            own = words[a:b]
            classes = CLASSES[np.frombuffer(texts[first + k] or b"", dtype=np.uint8)]
            triples, counts = np.unique((classes[:-2] << 12) | (classes[1:-1] << 6) | classes[2:], return_counts=True)
            shape = mix((triples.astype(np.uint64) << np.uint64(3)) | _dense(counts, len(classes)))
            again = np.array([np.count_nonzero(own[1:] == own[:-1])]) if len(own) > 1 else np.zeros(0)
            stutter = mix(_dense(again, len(own)) + np.uint64(1 << 40)) if again.any() else shape[:0]
            pairs = shingle_hashes(own, 2)
            yield np.unique(np.concatenate((shape, stutter, own, pairs)) % np.uint64(FEATURES)).astype(np.int32)


def _scaled_margin(found: np.ndarray, weights: np.ndarray) -> float:
    return float(weights[found].sum()) / max(len(found), 1) ** 0.5


def fit_model(rows: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Feature weights and the slope and offset of the logistic curve, from features and 0/1 labels.

    With labels of one class only, or none, all weights are zero and the score is the smoothed share of good rows.
    """
    check = np.arange(len(rows)) % 5 == 4
    weights = np.zeros(FEATURES, dtype=np.float32)
    if good.any() and not good.all():
        seen = [np.full(FEATURES, SMOOTHING), np.full(FEATURES, SMOOTHING)]
        for found, label, held in zip(rows, good, check):
            if not held:
                seen[int(label)][found] += 1
        ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
        fit = np.flatnonzero(~check)
        sign = np.where(good, 1.0, -1.0)
        cost = np.where(good, 1.0, good.sum() / (~good).sum()) * PENALTY
        scaled = {i: ratio[rows[i]] / max(len(rows[i]), 1) ** 0.5 for i in fit}
        norm = {i: float(x @ x) for i, x in scaled.items()}
        dual, plane = np.zeros(len(rows)), np.zeros(FEATURES)
        order = np.random.default_rng(7)
        for _ in range(EPOCHS):
            for i in order.permutation(fit):
                if norm[i] > 0:
                    slope = sign[i] * float(plane[rows[i]] @ scaled[i]) - 1
                    new = min(max(dual[i] - slope / norm[i], 0.0), cost[i])
                    plane[rows[i]] += (new - dual[i]) * sign[i] * scaled[i]
                    dual[i] = new
        weights = (plane * ratio).astype(np.float32)
    held = np.flatnonzero(check) if check.any() else np.arange(len(rows))
    return weights, *_fit_curve(np.array([_scaled_margin(rows[i], weights) for i in held]), good[held].astype(float))


def _fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number by Newton's method, with smoothed labels."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    slope, offset = 1.0, 0.0
    if not margins.any():
        return 0.0, float(np.log(share / (1 - share)))
    target = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        miss, spread = p - target, p * (1 - p) + 1e-6
        hess = np.array([[spread @ margins**2 + 1e-3, spread @ margins], [spread @ margins, spread.sum() + 1e-3]])
        step = np.linalg.solve(hess, [miss @ margins + 1e-3 * slope, miss.sum()])
        slope, offset = slope - float(np.clip(step[0], -2, 2)), offset - float(np.clip(step[1], -2, 2))
    return slope, offset


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.tobytes() for x in indicators(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("good")], names=["found", "good"])


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((found, good) for b in batches for found, good in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
    weights, slope, offset = fit_model([np.frombuffer(found, dtype=np.int32) for found, _ in rows],
                                       np.array([good for _, good in rows], dtype=bool))
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([slope]), pa.array([offset])],
                                     names=["weights", "slope", "offset"])


def held_out(doc_id="doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


class QualityModel:
    """A fitted model; ``fit`` it on labelled documents and add its score to any table with texts."""

    def __init__(self, spark: SparkSession, weights: bytes, slope: float, offset: float) -> None:
        self.slope, self.offset = slope, offset
        self.weights = spark.sparkContext.broadcast(weights)

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = FIT_ROWS) -> QualityModel:
        """Fit on at most ``most`` labelled documents, drawn by a hash of their ids and never from the held-out fifth.

        ``labels`` has ``doc_id`` and a 0/1 column. NULL labels are ignored; of contradicting labels the larger
        counts; NULL texts count as empty.
        """
        spark = docs.sparkSession
        ship_package(spark)
        known = labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg((F.max(label) > 0).alias("good"))
        drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")
        features = texts.select("text", "good").mapInArrow(_feature_rows, "found binary, good boolean")
        fitted = features.repartition(1).mapInArrow(_fit_rows, "weights binary, slope double, offset double").first()
        return cls(spark, bytes(fitted["weights"]), fitted["slope"], fitted["offset"])

    def score(self, text: Column) -> Column:
        """A score between 0 and 1 for each whole text, higher for better text; empty and NULL texts get one too."""
        sent, slope, offset = self.weights, self.slope, self.offset

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            weights = np.frombuffer(sent.value, dtype=np.float32)
            margins = np.array([_scaled_margin(found, weights) for found in indicators(texts.to_pylist())])
            return pa.array(1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30))), pa.float64())

        return scores(text.cast("binary"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, from a model fitted on the labelled four fifths."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
