"""Benchmark passages in training text, found by latent semantic retrieval.

Texts are read as passages of words without punctuation or case. Their TF-IDF
vectors over the benchmark's telling words are reduced by a randomised singular
value decomposition. Windows of every document whose latent vector is close to a
benchmark passage are candidates. A candidate is a leak if the longest common
subsequence covers enough of the passage and of its answer, so that reworded and
interrupted copies count too.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.sums import SCHEMA, summed, vector_rows
from rinkcast.llm.words import hash_words, hashed_rows, text_bytes, with_id

#: Words in a block; windows begin at blocks. Words in a benchmark passage, longer items have several.
BLOCK, PASSAGE = 16, 64
#: Benchmark passages searched for in one pass over the documents.
GROUP = 4096
RANK, EXTRA = 96, 16
#: Words in more than this share of passages tell little; an item's rarest words always count.
COMMON, ALWAYS = 0.02, 6
LEAST_COSINE, LEAST_COMMON = 0.5, 0.6
TERM_BITS = 18


@dataclass
class Needle:
    """One benchmark passage: its item's row, its words, and where its answer begins."""
    item: int
    words: np.ndarray
    answer: int
    places: dict[int, int] = field(default_factory=dict)

    def __post_init__(self):
        for i, word in enumerate(self.words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def common(self, words: list[int]) -> int:
        """Bits of passage words that a longest common subsequence with ``words`` matches, by bit-parallel steps."""
        full = (1 << len(self.words)) - 1
        row = full
        for word in words:
            found = self.places.get(word)
            if found:
                met = row & found
                row = (row + met | row - met) & full
        return full & ~row


def needles(texts: list[str | None], answers: list[str | None] | None = None) -> list[Needle]:
    """Passages of each text. The answer is the given one, appended, or else the last quarter."""
    found = []
    for item, text in enumerate(texts):
        answer = answers[item] if answers else None
        data, offsets = text_bytes(pc.utf8_lower(pa.array([text or "", answer or ""], pa.string())))
        words, rows = hash_words(data, offsets, marks=False)
        parts = max(1, -(-len(words) // PASSAGE))
        for part in np.array_split(words, parts):
            if len(part):
                own = int(rows[2] - rows[1]) if parts == 1 else 0
                found.append(Needle(item, part, len(part) - (own or max(1, len(part) // 4))))
    return found


def _columns(table: np.ndarray, words: np.ndarray, rows: np.ndarray, size: int):
    """Telling words of a slice: their column and their block, and each row's first block of ``size`` words."""
    counts = np.diff(rows)
    blocks = np.concatenate([[0], np.cumsum(-(-counts // size))])
    column = table[words >> np.uint64(64 - TERM_BITS)]
    at = np.flatnonzero(column >= 0)
    row = np.searchsorted(rows, at, side="right") - 1
    return column[at], blocks[row] + (at - rows[row]) // size, blocks


def _frequencies(table: np.ndarray, columns: int):
    def run(batches):
        held = np.zeros(columns + 1)
        for batch in batches:
            for _, _, words, rows in hashed_rows(batch.column(0), marks=False):
                column, block, blocks = _columns(table, words, rows, PASSAGE)
                held[:-1] += np.bincount(np.unique(block * columns + column) % columns, minlength=columns)
                held[-1] += blocks[-1]
        yield vector_rows(held[None])
    return run


def _sketch(column: np.ndarray, block: np.ndarray, weights: np.ndarray, probe: np.ndarray, into: np.ndarray) -> None:
    """Add A'A times ``probe`` for the passages (rows of A) that a slice holds."""
    if not len(column):
        return
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    lengths = np.diff(np.append(starts, len(block)))
    seen = np.add.reduceat(probe[column] * weights[column, None], starts, axis=0)
    order = np.argsort(column, kind="stable")
    ends = np.flatnonzero(np.append(True, np.diff(column[order]) != 0))
    into[column[order][ends]] += np.add.reduceat(np.repeat(seen, lengths, axis=0)[order], ends, axis=0) * weights[column[order][ends], None]


def _sketched(shared):
    def run(batches):
        table, weights, probe = shared.value
        total = np.zeros(probe.shape, np.float32)
        for batch in batches:
            for _, _, words, rows in hashed_rows(batch.column(0), marks=False):
                column, block, _ = _columns(table, words, rows, PASSAGE)
                _sketch(column, block, weights, probe, total)
        yield vector_rows(total)
    return run


def latent_space(sketch: np.ndarray, probe: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of A from Y = A'A times a random probe, by the Nystroem formula."""
    shift = 1e-6 * np.linalg.norm(sketch)
    shifted = sketch + shift * probe
    inner = probe.T @ shifted
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    keep = values > values.max(initial=0.0) * 1e-9
    left, _, _ = np.linalg.svd(shifted @ (vectors[:, keep] / np.sqrt(values[keep])), full_matrices=False)
    return left[:, :rank]


def _leaks(shared):
    def run(batches):
        table, projection, sought, latent = shared.value
        spans = np.array([-(-len(n.words) // BLOCK) + 1 for n in sought])
        for batch in batches:
            found = []
            for first, _, words, rows in hashed_rows(batch.column(1), marks=False):
                column, block, blocks = _columns(table, words, rows, BLOCK)
                if not len(column):
                    continue
                starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
                sums = np.zeros((blocks[-1] + 1, latent.shape[1]), np.float32)
                sums[block[starts] + 1] = np.add.reduceat(projection[column], starts, axis=0)
                sums = np.cumsum(sums, axis=0, dtype=np.float64)
                row = np.repeat(np.arange(len(rows) - 1), np.diff(blocks))
                begin = np.arange(blocks[-1])
                done = set()
                for span in np.unique(spans):
                    own = np.flatnonzero(spans == span)
                    # A window needn't begin where it would end beyond the text, unless at the text's beginning.
                    inside = np.flatnonzero((begin + span <= blocks[row + 1]) | (begin == blocks[row]))
                    end = np.minimum(inside + span, blocks[row[inside] + 1])
                    window = (sums[end] - sums[inside]).astype(np.float32)
                    length = np.sqrt(np.einsum("ij,ij->i", window, window))
                    near, which = np.nonzero(window @ latent[own].T >= np.maximum(LEAST_COSINE * length, 1e-3)[:, None])
                    for at, k in zip(inside[near].tolist(), own[which].tolist()):
                        doc, needle = int(row[at]), sought[k]
                        if (doc, k) in done:
                            continue
                        start = rows[doc] + (at - blocks[doc]) * BLOCK
                        met = needle.common(words[start:min(start + span * BLOCK, rows[doc + 1])].tolist())
                        size, answer = len(needle.words), met >> needle.answer
                        if met.bit_count() >= LEAST_COMMON * size and answer.bit_count() >= LEAST_COMMON * (size - needle.answer):
                            done.add((doc, k))
                            found.append((first + doc, needle.item, met.bit_count(), size, int(start - rows[doc])))
            if found:
                doc, item, common, size, start = map(np.array, zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), *map(pa.array, (item, common, size, start))],
                                                 names=["id", "item", "common_words", "passage_words", "first_word"])
    return run


def _search(texts: DataFrame, sought: list[Needle]) -> DataFrame:
    spark = texts.sparkSession
    terms = np.unique(np.concatenate([n.words for n in sought]) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    table = np.full(1 << TERM_BITS, -1, np.int32)
    table[terms] = np.arange(len(terms))
    held = summed(texts.select("text").mapInArrow(_frequencies(table, len(terms)), SCHEMA), (1, len(terms) + 1))[0]
    passages = held[-1] + len(sought)
    weights = np.log((passages + 1) / (held[:-1] + 1)).astype(np.float32)
    columns = [table[n.words >> np.uint64(64 - TERM_BITS)] for n in sought]
    telling = held[:-1] <= COMMON * passages
    for own in columns:
        telling[own[np.argsort(-weights[own], kind="stable")[:ALWAYS]]] = True
    kept = np.flatnonzero(telling)
    table[terms] = np.where(telling, np.cumsum(telling) - 1, -1)
    weights = weights[kept]
    probe = np.random.default_rng(3).standard_normal((len(kept), min(len(kept), RANK + EXTRA))).astype(np.float32)
    shared = spark.sparkContext.broadcast((table, weights, probe))
    sketch = summed(texts.select("text").mapInArrow(_sketched(shared), SCHEMA), probe.shape)
    own = np.zeros(probe.shape, np.float32)
    columns = [c[c >= 0] for c in (table[n.words >> np.uint64(64 - TERM_BITS)] for n in sought)]
    _sketch(np.concatenate(columns), np.repeat(np.arange(len(columns)), [len(c) for c in columns]), weights, probe, own)
    # The benchmark's passages weigh as much as all others, so that the space can tell them apart.
    sketch = own + sketch * (np.linalg.norm(own) / max(np.linalg.norm(sketch), 1e-12))
    projection = (latent_space(sketch, probe.astype(float), RANK) * weights[:, None]).astype(np.float32)
    latent = np.stack([projection[c].sum(axis=0) for c in columns])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    shared = spark.sparkContext.broadcast((table, projection, sought, latent))
    return texts.mapInArrow(_leaks(shared), with_id(texts, "item bigint, common_words bigint, passage_words bigint, first_word bigint"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Benchmark passages that documents hold, reworded ones included.

    A leak shares, in order, 0.6 of a passage's words and 0.6 of its answer's. The
    answer is ``answer_col`` or, without it, the passage's last quarter. Items of more
    than 64 words are searched for in passages of at most 64. The benchmark is read
    in groups of 4,096 passages, each with its own search over all whole documents.

    Returns one row per document row and leaked passage: the ids of both,
    ``common_words``, ``passage_words`` and ``first_word`` (where the window begins).
    Documents and items with a NULL, empty or wordless text leak nothing. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"), answer.alias("answer"))
    kind = items.schema["item_id"].dataType.simpleString()
    schema = with_id(texts, f"item_id {kind}, common_words bigint, passage_words bigint, first_word bigint")
    found, spark = None, docs.sparkSession

    def search(held: list) -> DataFrame:
        sought = needles([r["text"] for r in held], [r["answer"] for r in held] if answer_col else None)
        if not sought:
            return spark.createDataFrame([], schema)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(held)], f"item bigint, item_id {kind}")
        return _search(texts, sought).join(F.broadcast(names), "item").select(
            "id", "item_id", "common_words", "passage_words", "first_word")

    held, words = [], 0
    for row in items.toLocalIterator():
        held.append(row)
        words += max(1, len(row["text"] or "") // (2 * PASSAGE))
        if words >= GROUP:
            part, held, words = search(held), [], 0
            found = part if found is None else found.unionByName(part)
    if held or found is None:
        part = search(held)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)
