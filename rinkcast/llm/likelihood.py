"""Document log-likelihoods under a recurrent language model and under word frequencies.

Word counts cover the whole training text. The most frequent words are known to
every task; the counts of all others are joined in, so no task needs the whole
vocabulary. The network predicts frequent words one by one and others by class, a
class being the words that end alike. Within such a class a word's share is its count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm import recurrent as R
from rinkcast.llm.words import hash_words, mix, slices, text_bytes, with_id, word_spans
from rinkcast.operators.sums import SCHEMA, summed, vector_rows
from rinkcast.session import stash

END_WORD = np.uint64(1)
#: Words whose counts every task knows.
FREQUENT = 65_536
#: Shares of the training texts. The network learns from one after another, tasks agreeing in between.
ROUNDS = 3


def _tokens(column: pa.Array):
    """For each slice: first and end row, word hashes with an end after each text, classes, text bounds."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        part = offsets[first:last + 1]
        own, at = data[part[0]:part[-1]], part - part[0]
        words, rows = hash_words(own, at)
        starts, ends, _ = word_spans(own, at)
        near = np.maximum(ends - 2, starts)
        lower = lambda b: np.where((b >= 65) & (b <= 90), b + 32, b).astype(np.uint64)
        tail = (mix(lower(own[ends - 1]) * np.uint64(256) + lower(own[near])) % np.uint64(R.TAIL_CLASSES)).astype(np.int64) \
            if len(words) else np.empty(0, np.int64)
        yield first, last, np.insert(words, rows[1:], END_WORD), np.insert(tail, rows[1:], 0), rows + np.arange(len(rows))


def _merged(held: list) -> list:
    words, first, inverse = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
    return [(words, np.concatenate([h[1] for h in held])[first], np.bincount(inverse, np.concatenate([h[2] for h in held])))]


def _counted(batches):
    held, size = [], 0
    for batch in batches:
        for _, _, words, tail, _ in _tokens(batch.column(0)):
            found, first, n = np.unique(words, return_index=True, return_counts=True)
            held.append((found, tail[first], n))
            size += len(found)
            if size > 2_000_000:
                held = _merged(held)
                size = len(held[0][0])
                if size > 1_000_000:
                    yield _count_rows(held)
                    held, size = [], 0
    if held:
        yield _count_rows(_merged(held))


def _count_rows(held: list) -> pa.RecordBatch:
    (words, tail, n), = held
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(tail), pa.array(n.astype(np.int64))],
                                      names=["word", "tail", "n"])


@dataclass
class LanguageModel:
    """Word counts (a table), what every task knows of them, and the network's parameters."""
    counts: DataFrame
    words: np.ndarray        # frequent words, sorted
    n: np.ndarray            # their counts
    targets: np.ndarray      # their place among the network's words, or -1
    tail_log: np.ndarray     # log10 of each class's smoothed size
    total: int
    distinct: int
    network: np.ndarray

    def place(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each word among the frequent ones, and whether it is one of them."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def encode(self, words: np.ndarray, tail: np.ndarray) -> np.ndarray:
        """The network's targets."""
        at, known = self.place(words)
        own = np.where(known, self.targets[at], -1)
        return np.where(own >= 0, own, R.HEAD + tail)


def _learned(shared):
    def run(batches):
        model, network = shared.value
        streams = [model.encode(words, tail) for batch in batches for _, _, words, tail, _ in _tokens(batch.column(0))]
        stream = np.concatenate(streams) if streams else np.empty(0, np.int64)
        if len(stream):
            yield vector_rows(np.append(R.trained(network, stream).astype(np.float64), 1.0) * len(stream))
    return run


def train_language_model(texts: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all words of ``texts`` and train the network on them.

    The network makes one pass over the training texts, in rounds. In each round every
    task learns from its own texts of that round's share, beginning with the common
    parameters, and the results are averaged by their number of words. NULL texts
    count as empty.
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(text_col).cast("string").alias("text"))
    counts = stash(rows.mapInArrow(_counted, "word bigint, tail bigint, n bigint").groupBy("word").agg(
        F.min("tail").alias("tail"), F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    most = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    words, n = most["word"].to_numpy(np.int64).view(np.uint64), most["n"].to_numpy(np.int64)
    if END_WORD not in words:
        words, n = np.append(words, END_WORD), np.append(n, texts.count())
    # The end of a text comes first, then words by count.
    rank = np.argsort(np.where(words == END_WORD, -1, np.arange(len(words))), kind="stable")[:R.HEAD]
    targets = np.full(len(words), -1)
    targets[rank] = np.arange(len(rank))
    head = np.zeros(R.HEAD)
    head[:len(rank)] = n[rank]
    frequent = spark.createDataFrame([(int(w),) for w in words[rank].view(np.int64)], "word bigint")
    sizes = np.zeros((2, R.TAIL_CLASSES))
    for r in counts.join(F.broadcast(frequent), "word", "left_anti").groupBy("tail").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        sizes[:, r["tail"]] = r["n"], r["v"]
    order = np.argsort(words)
    network = R.initial(head, sizes[0])
    model = LanguageModel(None, words[order], n[order], targets[order], np.log10(sizes.sum(axis=0) + 1), total, distinct, network)
    dealt = rows.withColumn("round", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(ROUNDS)))
    for part in range(ROUNDS):
        shared = spark.sparkContext.broadcast((model, network))
        found = summed(dealt.filter(F.col("round") == part).select("text").mapInArrow(_learned(shared), SCHEMA), R.PARAMETERS + 1)
        if found[-1]:
            network = (found[:-1] / found[-1]).astype(np.float32)
    model.counts, model.network = counts, network
    return model


def _scored(shared):
    def run(batches):
        model = shared.value
        for batch in batches:
            parts = []
            for first, last, words, tail, rows in _tokens(batch.column(1)):
                at, known = model.place(words)
                targets = np.where(known & (model.targets[at] >= 0), model.targets[at], R.HEAD + tail)
                logs = np.where(known, np.log10(model.n[at] + 1.0), 0.0)
                other = targets >= R.HEAD
                inner = np.where(other, logs - model.tail_log[np.where(other, targets - R.HEAD, 0)], 0.0)
                row = rows[:-1]
                rare = np.add.reduceat(~known, row).astype(np.int32)
                parts.append((np.diff(rows), np.add.reduceat((known & (model.n[at] > 0)).astype(np.int64), row), np.add.reduceat(logs, row),
                              np.add.reduceat(inner, row), rare, words[~known].view(np.int64), targets))
            if not parts:
                continue
            n, known, logs, inner, rare, words, targets = (np.concatenate(p) for p in zip(*parts))
            network = R.log_likelihoods(model.network, targets, np.concatenate([[0], np.cumsum(n)])) / np.log(10)
            ends = np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n.astype(np.int64), known, logs, network + inner)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(words))],
                names=["id", "n_tokens", "known", "logs", "score", "rare"])
    return run


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-likelihood of every whole text, to base 10.

    Tokens are the words, runs of bytes other than space and tab to carriage return
    with A-Z lower-cased, and one end. Returns one row per input row: the id,
    ``n_tokens``, ``n_known`` (tokens that training held), ``train_tokens``,
    ``base_score`` (under add-one word frequencies, with one more word for all unknown ones)
    and ``score`` (under the network). A NULL text counts as empty: its end alone is scored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts, model.counts = model.counts, None
    shared = spark.sparkContext.broadcast(model)
    model.counts = counts
    scored = stash(rows.mapInArrow(_scored(shared), with_id(rows, "n_tokens bigint, known bigint, logs double, score double, rare array<bigint>"))
                   .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    more = F.coalesce("more_logs", F.lit(0.0))
    smooth = float(np.log10(model.total + model.distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(model.total)).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * smooth).alias("base_score"), (F.col("score") + more).alias("score"))
