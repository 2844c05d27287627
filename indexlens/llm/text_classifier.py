"""A softmax classifier over hashed words and word parts.

A text's features are the distinct hashes of its words and of their first and
last bytes, so that inflected and compound forms share evidence.  The model is
fitted on a bounded sample of labelled rows and applied to any number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlens.llm.hashing import hash_words

#: Most labelled rows that a model is fitted on; which ones depends on their ids alone.
FIT_ROWS = 8000
#: Features that a model keeps, those that tell classes apart best.
FEATURES = 8192

_SPACE = 1 << 20
_PARTS = (4, 5, 6, -2)
_SLICE = 256
_STEPS = 150
_DECAY = 1e-4


def _occurrences(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of the texts, the bounds of their words and the words' feature numbers."""
    for at in range(0, len(texts), _SLICE):
        words = hash_words(texts[at:at + _SLICE], lower=False, parts=_PARTS)
        kinds = [(hashes ^ np.uint64(kind)) & np.uint64(_SPACE - 1) for kind, hashes in enumerate([words.hashes, *words.parts])]
        yield words.bounds, np.stack(kinds, axis=1).astype(np.int32)


def text_features(texts: list[str | None]) -> list[np.ndarray]:
    """Distinct feature numbers of each text, in ascending order."""
    return [np.unique(found[a:b]) for bounds, found in _occurrences(texts) for a, b in zip(bounds[:-1], bounds[1:])]


@dataclass
class TextClassifier:
    """Fitted model: class probabilities from the features that it kept."""

    places: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """One row of class probabilities per text."""
        scores = [np.zeros((0, len(self.bias)))]
        for bounds, found in _occurrences(texts):
            held = np.zeros((len(bounds) - 1, len(self.weights)), np.float32)
            held[np.repeat(np.arange(len(held)), np.diff(bounds))[:, None], self.places[found]] = 1
            scores.append(held @ self.weights.astype(np.float32))
        return _softmax(np.concatenate(scores) + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def _feature_counts(features: list[np.ndarray]) -> np.ndarray:
    """Number of texts that hold each feature."""
    counts = np.zeros(_SPACE, np.int32)
    for found in features:
        counts[found] += 1
    return counts


def _sums(values: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values[places]`` over the runs that begin at ``starts``.

    Each row of ``values`` adds up to 0, so the last column follows from the others.
    """
    sums = np.stack([np.add.reduceat(np.ascontiguousarray(column)[places], starts) for column in values.T[:-1]], axis=1)
    return np.column_stack([sums, -sums.sum(1)])


def fit_classifier(features: list[np.ndarray], labels: np.ndarray, classes: int) -> TextClassifier:
    """Fit by accelerated gradient descent with a small weight decay.

    Without labelled rows every class is equally likely.
    """
    places = np.full(_SPACE, 0, np.int32)
    if not len(labels):
        return TextClassifier(places, np.zeros((1, classes)), np.zeros(classes))
    counts = np.stack([_feature_counts([x for x, label in zip(features, labels) if label == k]) for k in range(classes)], axis=1)
    own = np.bincount(labels, minlength=classes)
    expected = counts.sum(1, keepdims=True) * own / len(labels)
    spread = np.where(counts.sum(1) >= 3, ((counts - expected) ** 2 / np.maximum(expected, 0.5)).max(1), 0)
    chosen = np.argsort(-spread, kind="stable")[:FEATURES]
    chosen = chosen[spread[chosen] > 0]
    places[chosen] = np.arange(1, len(chosen) + 1)
    # Place 0 stands for the features that were not kept; its weights stay 0.  Every text
    # holds it once, so that no sum below is over nothing.
    kept = [np.append(found[found > 0], 0) for found in (places[x] for x in features)]
    sizes = np.array([len(x) for x in kept])
    columns, rows = np.concatenate(kept).astype(np.intp), np.repeat(np.arange(len(labels)), sizes)
    by_column = rows[np.argsort(columns, kind="stable")]
    uses = np.bincount(columns, minlength=len(chosen) + 1)
    row_starts, column_starts = np.cumsum(sizes) - sizes, np.cumsum(uses) - uses
    truth = np.eye(classes)[labels]
    weights, bias = np.zeros((len(chosen) + 1, classes)), np.log((own + 1) / (len(labels) + classes))
    ahead, momentum = weights.copy(), 0.9
    scale = 4 / uses[:, None] ** 0.5 / len(labels) ** 0.5
    for _ in range(_STEPS):
        error = (_softmax(_sums(ahead, columns, row_starts) + bias) - truth) / len(labels) ** 0.5
        moved = ahead - 0.4 * scale * _sums(error, by_column, column_starts) - _DECAY * ahead
        moved[0] = 0
        ahead, weights = moved + momentum * (moved - weights), moved
        bias = bias - 0.5 * error.sum(0) / len(labels) ** 0.5
    return TextClassifier(places, weights, bias)


def sample_labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, limit: int = FIT_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents, picked by a hash of their ids.

    ``labels`` has the columns ``id_col`` and ``label``; null labels don't count.
    Ids are picked before any text is read, and a repeated id counts once.
    """
    known = labels.where("label IS NOT NULL").groupBy(id_col).agg(F.min("label").cast("int").alias("label"))
    chosen = (known.join(docs.select(id_col), id_col, "left_semi")
              .orderBy(F.xxhash64(id_col), id_col).limit(limit))
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    return (texts.join(F.broadcast(chosen), id_col).groupBy(id_col, "label").agg(F.min("text").alias("text"))
            .select("text", "label"))


def fit_on_table(sample: DataFrame, classes: int, restore=None) -> TextClassifier:
    """Fit on the rows of ``sample_labelled``.

    ``restore`` is applied to the texts first.
    """
    features, labels = [], []
    for batch in sample.toArrow().to_batches(max_chunksize=_SLICE):
        texts = batch.column(0).to_pylist()
        features += text_features(restore(texts) if restore else texts)
        labels += batch.column(1).to_pylist()
    return fit_classifier(features, np.array(labels, np.int64), classes)
