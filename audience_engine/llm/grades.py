"""Graded text quality by ordinal cumulative-link regression on hashed text.

One weight vector over hashed text features scores a document; ordered
thresholds on that score part the grades: the chance of a grade up to k is
the logistic function of threshold k minus the score. From it follow the
expected grade and the chance of reaching the grade that a selection asks for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.llm.batches import binary_column, text_blocks, utf8
from audience_engine.llm.words import fingerprints, word_spans

BITS = 18
EDGE = 3
#: So many texts at once bound the arrays of a training step.
TEXTS_AT_ONCE = 1000


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: row and feature number, and the number of features a row.

    A word gives itself, its first and last bytes, and a mark if it repeats
    the word before it.
    """
    data, at = utf8(column)
    begins, ends, row = word_spans(data, at)
    words = fingerprints(data, begins, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1])) + 1 if len(words) else np.zeros(0, np.int64)
    kinds = [words, fingerprints(data, begins, np.minimum(begins + EDGE + 1, ends)) + np.uint64(1), fingerprints(data, np.maximum(ends - EDGE, begins), ends) + np.uint64(2), np.full(len(again), 12345, np.uint64)]
    rows = np.concatenate([row, row, row, row[again]])
    keys = np.unique(rows.astype(np.uint64) << np.uint64(BITS) | np.concatenate(kinds) >> np.uint64(64 - BITS)) if len(rows) else np.zeros(0, np.uint64)
    found = (keys >> np.uint64(BITS)).astype(np.int64)
    return found, (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), np.bincount(found, minlength=len(column))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """Weights of the hashed features, and the thresholds between grades 0, 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, rows: np.ndarray, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The chance of each text to reach grade 1, 2 and so on, one column a grade."""
        score = np.bincount(rows, self.weights[features], len(counts)) / np.sqrt(np.maximum(counts, 1))
        return _sigmoid(score[:, None] - self.thresholds)


def fit(features: np.ndarray, counts: np.ndarray, grades: np.ndarray, steps: int = 150, rate: float = 0.5, decay: float = 1e-6) -> GradeModel:
    """Maximum likelihood with Adam steps over the whole sample; ``features`` has those of each text, one text after the other."""
    levels = int(grades.max()) + 1
    share = np.array([(grades < k).mean() for k in range(1, levels)])
    weights, thresholds = np.zeros(1 << BITS), np.log(np.clip(share, 1e-3, 1) / np.clip(1 - share, 1e-3, 1))
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(counts)))
    parts = [(slice(i, i + TEXTS_AT_ONCE), features[ends[i] : ends[min(i + TEXTS_AT_ONCE, len(counts))]]) for i in range(0, len(counts), TEXTS_AT_ONCE)]
    moments = [np.zeros(len(weights) + len(thresholds)) for _ in range(2)]
    for step in range(1, steps + 1):
        score = scale * np.concatenate([np.bincount(np.repeat(np.arange(len(counts[texts])), counts[texts]), weights[own], len(counts[texts])) for texts, own in parts])
        edges = np.concatenate([np.full((len(score), 1), -40.0), thresholds - score[:, None], np.full((len(score), 1), 40.0)], axis=1)
        below = _sigmoid(edges)
        each = np.arange(len(score))
        low, high = below[each, grades], below[each, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = (slope_high - slope_low) / len(score)
        by_threshold = np.array([((grades == k) * slope_low - (grades == k - 1) * slope_high).sum() for k in range(1, levels)]) / len(score)
        by_weight = decay * weights
        for texts, own in parts:
            by_weight += np.bincount(own, np.repeat((by_score * scale)[texts], counts[texts]), len(weights))
        gradient = np.concatenate([by_weight, by_threshold])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= move[: len(weights)]
        thresholds = np.sort(thresholds - 0.2 * move[len(weights) :])
    return GradeModel(weights.astype(np.float32), thresholds)


def train(df: DataFrame, text: str, grade: str, rows: int = 6000) -> GradeModel:
    """Fit on at most ``rows`` graded rows, those with the smallest hash of all their columns.

    With an id among the columns, copies of a text so enter the sample in
    proportion and not all together. Only the hashed features of that bounded
    sample reach the driver. Rows without a grade or text are left out. If no
    row is left, the model knows no grade above 0: it gives every text grade 0
    and selects none.
    """
    sample = df.where(F.col(text).isNotNull() & F.col(grade).isNotNull()).select(F.col(text).alias("text"), F.col(grade).cast("long").alias("grade"), F.xxhash64(*df.columns).alias("order"))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            _, features, counts = text_features(part.column("text"))
            offsets = np.concatenate(([0], np.cumsum(counts))) * 4
            yield pa.RecordBatch.from_arrays([part.column("grade"), part.column("order"), binary_column(features.astype("<u4").view(np.uint8), offsets)], ["grade", "order", "features"])

    found = sample.mapInArrow(collect, "grade long, order long, features binary").orderBy("order").limit(rows).toArrow()
    if not len(found):
        return GradeModel(np.zeros(1 << BITS, np.float32), np.zeros(0))
    data, at = utf8(found.column("features").combine_chunks())
    return fit(data.view("<u4"), np.diff(at) // 4, found.column("grade").to_numpy().astype(np.int64))


def graded(df: DataFrame, text: str, model: GradeModel, wanted: int, least: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``reach_probability`` (of grade ``wanted`` or more) and ``selected``.

    A text without words has grade 0 and is not selected. Columns of these
    names are replaced.
    """
    added = ["expected_grade", "reach_probability", "selected"]
    df = df.drop(*added)
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*df.schema.fields, *(T.StructField(n, T.DoubleType()) for n in added[:2]), T.StructField(added[2], T.BooleanType())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, text):
            rows, features, counts = text_features(part.column(text))
            reach = shared.value.reach(rows, features, counts) * (counts > 0)[:, None]
            tail = reach[:, wanted - 1] if wanted <= reach.shape[1] else np.zeros(len(part))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(reach.sum(1)), pa.array(tail), pa.array((tail >= least) & (counts > 0))], schema.names)

    return df.mapInArrow(score, schema)
