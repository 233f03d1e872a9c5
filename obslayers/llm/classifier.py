"""Quality classifier: a support vector machine on n-grams scaled by naive Bayes.

A text is the set of its n-grams: byte triples, triples of character shapes (capital, small
letter, digit, space, each mark), and how often a word follows itself. Each n-gram present
counts with the logarithm of how much likelier it is in good texts than in bad ones. A linear
model with hinge loss is fitted to these vectors by dual coordinate descent, and its margin is
turned into a probability on texts it was not fitted to.

The model is fitted on a bounded sample of the labelled texts; every text is then scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslayers.llm.columns import body

SAMPLE_ROWS = 6000
SAMPLE_FEATURES = 20_000_000
TRIPLES, SHAPES = 1 << 17, 1 << 15
SIZE = TRIPLES + SHAPES + 8
SLICE = 1 << 20


def _shape_table() -> np.ndarray:
    """Class of every byte: letters, capitals, digits and spaces share one each."""
    table = np.ones(256, np.uint32)
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[marks] = 6 + np.arange(len(marks)) % 26
    table[65:91], table[48:58], table[10], table[[9, 11, 12, 13, 32]] = 2, 3, 4, 5
    return table


_SHAPE = _shape_table()


def _distinct(ids: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    order = np.arange(len(ids), dtype=np.int32)
    scratch[ids] = order
    return ids[scratch[ids] == order]


def text_features(text: str, scratch: np.ndarray) -> np.ndarray:
    """Distinct features of the whole text, as positions in the model's weights."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    parts = []
    for at in range(0, len(data), SLICE):  # a very long text takes no more memory than a slice
        piece = data[at:at + SLICE + 2]
        if len(piece) < 3:
            break
        raw, shape = piece.astype(np.uint32), _SHAPE[piece]
        triple = raw[:-2] * np.uint32(65599) + raw[1:-1] * np.uint32(2654435) + raw[2:] * np.uint32(40503)
        parts.append(_distinct(((triple >> np.uint32(3)) % TRIPLES).astype(np.int64), scratch))
        parts.append(_distinct((TRIPLES + shape[:-2] * 1024 + shape[1:-1] * 32 + shape[2:]).astype(np.int64), scratch))
    words = text.split()
    again = sum(map(eq, words, words[1:])) / max(1, len(words))
    parts.append(np.array([TRIPLES + SHAPES + int(np.searchsorted([0.001, 0.02, 0.05, 0.1, 0.3], again))]))
    ids = np.concatenate(parts)
    return _distinct(ids, scratch) if len(data) > SLICE else ids


@dataclass
class QualityModel:
    """``ratios`` scale the features, ``weights`` include them; ``slope`` and ``shift`` calibrate."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        own = self.ratios[features]
        return float(self.weights[features].sum() / max(1e-6, np.sqrt((own * own).sum())) + self.weights[-1])

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 15,
        seed: int = 3) -> QualityModel:
    """Fit on feature lists and 0/1 labels. With one class only, every text gets its share."""
    good = labels == 1
    if good.all() or not good.any():
        share = 0.99 if good.all() and len(labels) else 0.01 if len(labels) else 0.5
        return QualityModel(np.zeros(SIZE), np.zeros(SIZE + 1), 1.0, float(np.log(share / (1 - share))))
    order = np.random.default_rng(seed).permutation(len(rows))
    held = order[: len(rows) // 5]
    used = order[len(rows) // 5:] if len(set(labels[order[len(rows) // 5:]])) == 2 else order

    counts = np.ones((2, SIZE))
    for i in used:
        counts[int(labels[i]), rows[i]] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    ratios = np.log(counts[1] / counts[0])
    # Dual coordinate descent: one multiplier per text, kept between 0 and its cost. The
    # rarer class costs more, so that both weigh the same.
    signs = np.where(good, 1.0, -1.0)
    limit = cost * len(used) / (2 * np.array([(~good[used]).sum(), good[used].sum()]))
    values = {i: ratios[rows[i]] / max(1e-6, np.linalg.norm(ratios[rows[i]])) for i in used}
    plane, bias, dual = np.zeros(SIZE), 0.0, np.zeros(len(rows))
    for step in range(passes):
        for i in np.random.default_rng(seed + step).permutation(used):
            gradient = signs[i] * (plane[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), limit[int(labels[i])])  # |x|^2 + 1 = 2
            if new != dual[i]:
                change = (new - dual[i]) * signs[i]
                plane[rows[i]] += change * values[i]
                bias, dual[i] = bias + change, new
    model = QualityModel(ratios, np.append(plane * ratios, bias))
    _calibrate(model, [rows[i] for i in held], labels[held])
    return model


def _calibrate(model: QualityModel, rows: list[np.ndarray], labels: np.ndarray) -> None:
    """Logistic curve from margin to probability, by Newton's method with a weak prior."""
    x = np.array([model.margin(r) for r in rows] + [1.0, -1.0])
    y = np.append(labels, [1.0, 0.0])
    design, theta = np.column_stack([x, np.ones(len(x))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (p - y) + 0.01 * theta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        theta -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    model.slope, model.shift = float(max(theta[0], 1e-3)), float(theta[1])


def fit_quality_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                      sample_rows: int = SAMPLE_ROWS, sample_features: int = SAMPLE_FEATURES) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled texts, those whose keys have the least hashes.

    Rows without a label are left out. One task gets the feature numbers of the sample, in order of
    the hashes and no more than ``sample_features``, and the driver only gets the model. So
    the model does not depend on how the table is stored.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = np.zeros(SIZE, np.int32)
        for batch in batches:
            found = [text_features(t, scratch).astype("<u4").tobytes() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["place", "label", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels, left = [], [], sample_features
        for batch in batches:
            for own, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                rows.append(np.frombuffer(found.as_py(), "<u4"))
                labels.append(own)
                left -= len(rows[-1])
                if left < 0:
                    break
            if left < 0:
                break
        model = fit(rows, np.array(labels, np.int64))
        yield pa.RecordBatch.from_pylist([{"ratios": model.ratios.tobytes(), "weights": model.weights.tobytes(),
                                           "slope": model.slope, "shift": model.shift}])

    known = labelled.where(F.col(label).isNotNull()).select(
        F.xxhash64(F.lit(11), key).alias("place"), F.col(label).cast("int").alias("label"), body(F.col(text)).alias("text"))
    last = known.select("place").orderBy("place").limit(sample_rows).agg(F.max("place")).first()[0]
    if last is None:
        return fit([], np.zeros(0, np.int64))
    sample = known.where(F.col("place") <= last).mapInArrow(features, "place long, label int, features binary")
    ordered = sample.orderBy("place", "label", "features").limit(sample_rows)
    found = ordered.mapInArrow(fitted, "ratios binary, weights binary, slope double, shift double").first()
    return QualityModel(np.frombuffer(found["ratios"]), np.frombuffer(found["weights"]), found["slope"], found["shift"])


def with_quality(df: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``df`` with the probability that a text is good; a missing text counts as empty."""
    small = QualityModel(model.ratios.astype(np.float32), model.weights.astype(np.float32), model.slope, model.shift)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scratch = np.zeros(SIZE, np.int32)
        for texts in parts:
            margins = np.array([small.margin(text_features(t, scratch)) for t in texts], float)
            yield pd.Series(small.probability(margins))

    return df.withColumn(name, score(body(F.col(text))))
