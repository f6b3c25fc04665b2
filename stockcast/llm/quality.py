"""Quality rules: fixed text rules and a learned, calibrated verdict.

Every text is counted (words, symbols, repeated lines, repeated three-word
windows) and fails outright if it is too short or mostly repeats itself.  The
rest is judged by a logistic regression over hashed word and character
n-grams, fitted on labelled documents.  Its scores are turned into
probabilities on labelled rows kept out of the fit, and a document is kept if
its probability of being good reaches a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.batches import BLANKS, Words, text_slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Labelled documents used to fit the model, at most; chosen by a hash of their ids.
TRAINING_ROWS = 3000
#: Of the labelled documents, one in so many calibrates instead of fitting.
CALIBRATION_SHARE = 4
KEEP_PROBABILITY = 0.5
#: Hash buckets for word n-grams (one and two words), and as many for character n-grams (three bytes).
BUCKETS = 1 << 14
SCALE = 30.0

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass
class QualityModel:
    """Weights per bucket, and the line that turns scores into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -40, 40)))


def _grams(words: Words) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Buckets of the word and of the character n-grams, and the bounds of each text's."""
    single, pairs = words.hash, words.shingles(2)
    bits = np.uint64(64 - BUCKETS.bit_length() + 1)
    spread = np.uint64(0x9E3779B97F4A7C15)
    data = words.data.astype(np.uint32)
    triple = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16)) if len(data) > 2 else data[:0]
    chars = ((triple * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32) + BUCKETS
    return ([((single * spread) >> bits).astype(np.int32), ((pairs[0] * spread) >> bits).astype(np.int32), chars],
            [words.first, pairs[1], np.minimum(words.text_start, len(chars))])


def _means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def scores(words: Words, weights: np.ndarray) -> np.ndarray:
    return SCALE * sum(_means(weights[g], b) for g, b in zip(*_grams(words), strict=True))


def text_counts(texts: list[bytes], words: Words) -> dict[str, np.ndarray]:
    """The counts that the fixed rules look at, per text."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[words.text_start[1:]] - sums[words.text_start[:-1]]

    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    chars = per_text(~blank[words.data] & ((words.data & 0xC0) != 0x80))
    lines = [[x for x in t.split(b"\n") if x.strip(BLANKS)] for t in texts]
    window, bounds = words.shingles(3)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    _, which, times = np.unique(window + owner * np.uint64(0xD6E8FEB86659FD93), return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[which] > 1)
    at = twice - bounds[owner[twice].astype(int)] + words.first[owner[twice].astype(int)]
    repeated = np.zeros(len(words.start) + 1, np.int64)
    for i in range(3 if len(at) else 0):
        repeated[at + i] = 1
    repeated = np.concatenate([[0], np.cumsum(repeated)])
    return {"n_words": np.diff(words.first), "word_chars": chars, "n_symbols": per_text(_SYMBOL[words.data]),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
            "n_repeat_words": repeated[words.first[1:]] - repeated[words.first[:-1]]}


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit on at most ``rows`` documents with a quality label (0 or 1); repeated
    labels of one document count once, as the worst.  None if only one
    class is labelled, in which case the fixed rules stand alone."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            grams, bounds = _grams(Words(texts))
            bucket, value = [], []
            for i in range(len(texts)):
                x = sum(np.bincount(g[b[i]:b[i + 1]], minlength=2 * BUCKETS) * (SCALE / max(b[i + 1] - b[i], 1))
                        for g, b in zip(grams, bounds, strict=True))
                bucket.append(np.flatnonzero(x).astype("<i4").tobytes())
                value.append(x[x > 0].astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(bucket), pa.array(value)],
                                             ["doc_id", "quality", "bucket", "value"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("string"), "text", F.col("quality").cast("int"))
              .mapInArrow(features, "doc_id string, quality int, bucket binary, value binary").collect())
    sample = sorted(sample, key=lambda r: (r.doc_id[::-1], r.bucket, r.quality))
    x = [(np.frombuffer(r.bucket, "<i4"), np.frombuffer(r.value, "<f4")) for r in sample]
    y = np.array([r.quality for r in sample])
    held = np.arange(len(y)) % CALIBRATION_SHARE == 0
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        return None
    weights = _descend(x, y, np.flatnonzero(~held))
    score = np.array([float(v @ weights[b]) for b, v in x])
    return QualityModel(weights.astype(np.float32), *_calibrate(score[held], y[held]))


def _descend(x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, rows: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Logistic regression by gradient steps that adapt to each bucket; both classes weigh the same."""
    weights, seen = np.zeros(2 * BUCKETS), np.full(2 * BUCKETS, 1e-3)
    share = np.bincount(y[rows], minlength=2) / len(rows)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(rows):
            bucket, value = x[i]
            error = (1 / (1 + np.exp(-np.clip(value @ weights[bucket], -40, 40))) - y[i]) / (2 * share[y[i]])
            step = error * value
            seen[bucket] += step * step
            weights[bucket] -= 0.05 * step / np.sqrt(seen[bucket])
    return weights


def _calibrate(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds, by Newton steps on rows the weights
    have not seen; targets are drawn in a little, as few rows can't prove certainty."""
    good = y.sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (len(y) - good + 2))
    line, columns = np.zeros(2), np.column_stack([score, np.ones(len(score))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ line, -30, 30)))
        step = np.linalg.solve(columns.T @ (columns * (p * (1 - p) + 1e-6)[:, None]) + 1e-3 * np.eye(2), columns.T @ (p - target) + 1e-3 * line)
        line -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return float(line[0]), float(line[1])


def verdicts(texts: list[bytes], model: QualityModel | None, keep_probability: float) -> dict[str, np.ndarray]:
    """Counts, probability of being good (1 without a model) and verdict of every text."""
    words = Words(texts)
    counts = text_counts(texts, words)
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
    good = model.probability(scores(words, model.weights)) if model else np.ones(len(texts))
    return {**counts, "base_failed": failed, "good_probability": good, "kept": ~failed & (good >= keep_probability)}


def judge(docs: DataFrame, model: QualityModel | None, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the counts, ``base_failed``,
    ``good_probability`` (1 without a model) and ``kept``.

    A NULL or blank text has no words and fails.  Repeated rows are judged
    alike; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = verdicts(texts, shared.value, keep_probability)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, good_probability double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel | None, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield part.filter(pa.array(verdicts(texts, shared.value, keep_probability)["kept"]))

    return docs.mapInArrow(run, docs.schema)
