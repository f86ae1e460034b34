"""Toxic text by a linear model of character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.grams import gram_codes, letter_bytes
from rinkcast.llm.words import text_bytes, with_id

SIZES, BITS = (4, 5, 6), 18
SAMPLE = 20_000
#: Tasks that share the sample. Each sends the driver a megabyte for every evaluation of the loss.
PARTS = 8


@dataclass
class ToxicityModel:
    """Weight of every hashed n-gram, already times its log-count ratio, and the intercept."""
    weights: np.ndarray
    intercept: float


def _features(column: pa.Array):
    """The distinct hashed n-grams of each text."""
    data, offsets = text_bytes(column)
    table, last = letter_bytes(keep_marks=False), np.zeros(1 << BITS, np.int32)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        padded = np.full(b - a + 2, 32, np.uint8)
        padded[1:-1] = table[data[a:b]]
        codes = np.concatenate([gram_codes(padded, size, BITS) for size in SIZES])
        # Each n-gram keeps the number of its last place; only that one stays.
        places = np.arange(len(codes), dtype=np.int32)
        last[codes] = places
        yield codes[last[codes] == places]


def _counted(batches):
    """Documents of each class that hold each n-gram, for one partition."""
    counts, sizes = np.zeros((2, 1 << BITS), np.int32), [0, 0]
    for batch in batches:
        for label, codes in zip(batch.column(0).to_pylist(), _features(batch.column(1))):
            counts[label, codes] += 1
            sizes[label] += 1
    yield pa.RecordBatch.from_pydict({"label": pa.array([0, 1], pa.int32()), "docs": pa.array(sizes, pa.int64()),
                                      "counts": [counts[0].tobytes(), counts[1].tobytes()]})


def _listed(batches):
    for batch in batches:
        found = list(_features(batch.column(1)))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        codes = np.concatenate([np.empty(0, np.int32), *found]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(codes))], names=["label", "features"])


def _sloped(shared):
    """Logistic loss of one partition and its slope by n-gram, the intercept last."""
    def run(batches):
        weights, loss, slope = shared.value, 0.0, np.zeros((1 << BITS) + 1)
        for batch in batches:
            labels, codes = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy()
            rows = np.repeat(np.arange(len(labels)), np.diff(batch.column(1).offsets.to_numpy()))
            margins = np.bincount(rows, weights[codes], len(labels)) + weights[-1]
            loss += float((np.logaddexp(0, margins) - labels * margins).sum())
            off = 1 / (1 + np.exp(-np.clip(margins, -40, 40))) - labels
            slope[:-1] += np.bincount(codes, off[rows], 1 << BITS)
            slope[-1] += off.sum()
        yield pa.RecordBatch.from_pydict({"loss": [loss], "slope": [slope.astype(np.float32).tobytes()]})
    return run


def _minimum(loss, start: np.ndarray, most: int = 60) -> np.ndarray:
    """Minimise a smooth convex function, given with its slope, by L-BFGS."""
    at, (value, slope), pairs = start, loss(start), []
    for _ in range(most):
        step, scales = -slope, []
        for s, y in reversed(pairs):
            scales.append((s @ step) / (s @ y))
            step = step - scales[-1] * y
        step = step * ((pairs[-1][0] @ pairs[-1][1]) / (pairs[-1][1] @ pairs[-1][1]) if pairs else 1 / max(1e-12, np.linalg.norm(slope)))
        for (s, y), scale in zip(pairs, reversed(scales)):
            step = step + (scale - (y @ step) / (s @ y)) * s
        size, down = 1.0, slope @ step
        new, new_slope = loss(at + step)
        while new > value + 1e-4 * size * down and size > 1e-6:
            size /= 4
            new, new_slope = loss(at + size * step)
        if new >= value:
            break
        if size * step @ (new_slope - slope) > 0:
            pairs = [*pairs[-9:], (size * step, new_slope - slope)]
        done = value - new < 1e-4 * value
        at, value, slope = at + size * step, new, new_slope
        if done:
            break
    return at


def train_toxicity(labelled: DataFrame, label_col: str = "toxic", text_col: str = "text", most: int = SAMPLE) -> ToxicityModel:
    """Fit the classifier on about ``most`` labelled texts, chosen by a hash of the text.

    Rows whose label is neither 0 nor 1 are left out; a NULL text counts as empty.
    Log-count ratios come from the documents of each class that hold an n-gram. Every
    n-gram of these texts gets a weight, by ridge logistic regression. With one class
    only, or no rows, every text gets that class's smoothed share as its score.
    """
    rows = labelled.select(F.col(label_col).cast("int").alias("label"),
                           F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).filter("label in (0, 1)")
    share = -(-rows.count() // most) or 1
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).repartition(PARTS).persist()
    try:
        counts, docs = np.zeros((2, 1 << BITS)), np.zeros(2)
        for r in sample.mapInArrow(_counted, "label int, docs bigint, counts binary").collect():
            counts[r["label"]] += np.frombuffer(r["counts"], np.int32)
            docs[r["label"]] += r["docs"]
        if not docs.all():
            return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log((docs[1] + 0.5) / (docs[0] + 9.5))))
        rates = (counts + 0.5) / (docs[:, None] + 1)
        ratio = np.log(rates[1] / rates[0])
        held = sample.mapInArrow(_listed, "label int, features array<int>").persist()
        scale, ridge = np.append(ratio, 1.0), np.append(np.full(1 << BITS, 0.1), 1e-6)

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            shared = labelled.sparkSession.sparkContext.broadcast(weights * scale)
            parts = held.mapInArrow(_sloped(shared), "loss double, slope binary").collect()
            shared.destroy()
            slope = sum(np.frombuffer(r["slope"], np.float32).astype(np.float64) for r in parts)
            return sum(r["loss"] for r in parts) + float(ridge @ weights ** 2) / 2, slope * scale + ridge * weights

        try:
            fitted = _minimum(loss, np.zeros((1 << BITS) + 1)) * scale
        finally:
            held.unpersist()
    finally:
        sample.unpersist()
    return ToxicityModel(fitted[:-1].astype(np.float32), float(fitted[-1]))


def _scored(model: ToxicityModel):
    def run(batches):
        for batch in batches:
            margins = np.array([model.weights[codes].sum(dtype=np.float64) for codes in _features(batch.column(1))])
            scores = 1 / (1 + np.exp(-np.clip(margins + model.intercept, -40, 40)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """Probability that each whole text is toxic, and whether it reaches ``threshold``.

    Returns one row per input row: the id, ``score`` and ``predicted`` (1 or 0). A NULL
    or empty text is scored like one without any known n-gram. Only the text is read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_scored(model), with_id(rows, "score double")).select(
        F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
