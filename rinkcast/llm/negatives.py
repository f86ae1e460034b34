"""Hard negatives for contrastive training, by a secondary-sort shuffle.

Anchors and rows meet block by block. A block hands on only the scores that can
still count, as keys of (anchor, descending score, id). Spark deals these keys by
anchor and sorts them within each partition. One pass over a partition then opens a
window at each positive and gives out the negatives that fall into it, so that no
anchor's candidates are ever held together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.session import stash

#: Expected anchors and rows that one task compares at a time.
ANCHOR_BLOCK, ROW_BLOCK = 16_384, 4_096
#: Anchors whose scores are held at once.
SLICE = 256
KEYS = "anchor long, down long, id long, same boolean"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros; as integers where floats would round."""
    vectors = vectors.combine_chunks()
    sizes, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    dense = np.zeros((len(sizes), width), values.dtype)
    dense[np.arange(width) < sizes[:, None]] = values
    return dense


def _candidates(positives: int, negatives: int, share: int):
    """The keys of one block of anchors and one of rows that can still count.

    A row of the anchor's label counts only among the block's best. A negative must
    reach the share of the block's last positive, since the anchor's own last one
    scores no less, and be among the first of its score.
    """
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor", "down", "id", "same")}
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, rows))
            left, right = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
            if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width < 2 ** 53:
                left, right = left.astype(np.float64), right.astype(np.float64)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            for first in range(0, len(left), SLICE):
                scores = (left[first:first + SLICE] @ right.T).astype(np.int64)
                for anchor, label, row in zip(anchor_ids[first:first + SLICE], anchor_labels[first:first + SLICE], scores):
                    alike = np.flatnonzero((labels == label) & (ids != anchor))
                    alike = alike[np.argsort(-row[alike], kind="stable")[:positives]]
                    other = labels != label
                    if len(alike) == positives:
                        other &= 100 * row >= share * row[alike[-1]]
                    other = np.flatnonzero(other)
                    other = other[np.argsort(-row[other], kind="stable")]
                    run_starts = np.flatnonzero(np.diff(row[other], prepend=row[other][:1] + 1))
                    place = np.arange(len(other)) - np.repeat(run_starts, np.diff(run_starts, append=len(other)))
                    other = other[place < negatives]
                    chosen = np.concatenate([alike, other])
                    out["anchor"].append(np.full(len(chosen), anchor))
                    out["down"].append(-row[chosen])
                    out["id"].append(ids[chosen])
                    out["same"].append(np.arange(len(chosen)) < len(alike))
        kinds = {"anchor": np.int64, "down": np.int64, "id": np.int64, "same": np.bool_}
        return pa.table({n: np.concatenate(v) if v else np.empty(0, kinds[n]) for n, v in out.items()})
    return run


def mined(keys: Iterator[tuple[int, int, int, bool]], positives: int, negatives: int, share: int) -> Iterator[tuple]:
    """The result rows for (anchor, -score, id, same label) in sorted order.

    Holds the open windows of one anchor, and the first negatives of the current
    score, since a positive also takes those that tie with it and came before.
    """
    at = score = None
    opened, windows, tied = 0, [], []
    for anchor, down, row, same in keys:
        if anchor != at:
            at, score, opened, windows = anchor, None, 0, []
        if -down != score:
            score, tied = -down, []
            windows = [w for w in windows if w[2] < negatives and 100 * score >= share * w[1]]
        if same:
            if opened < positives:
                opened += 1
                if 100 * score >= share * score:
                    windows.append([row, score, len(tied)])
                    for rank, negative in enumerate(tied, 1):
                        yield at, row, rank, negative, score, score
        else:
            if len(tied) < negatives:
                tied.append(row)
            for window in windows:
                if window[2] < negatives:
                    window[2] += 1
                    yield at, window[0], window[2], row, window[1], score


def _streamed(positives: int, negatives: int, share: int):
    def run(batches):
        keys = (key for batch in batches for key in zip(*(c.to_pylist() for c in batch.columns)))
        held = []
        for row in mined(keys, positives, negatives, share):
            held.append(row)
            if len(held) == 10_000:
                yield _batch(held)
                held = []
        yield _batch(held)

    def _batch(rows):
        columns = np.array(rows, np.int64).reshape(-1, 6).T
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32) if i == 2 else c) for i, c in enumerate(columns)],
                                          names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
    return run


def hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, share: int = 80,
                   scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``anchors`` names the rows to ask for, by their id; all rows of ``vectors`` are
    searched. Components become ``floor(scale * x)``; a score is the integer inner
    product with the anchor and must fit 64 bits. Higher scores come first, ties by
    smaller id. An anchor's positives are its first ``positives`` other rows of the same
    label. For each, the result has the first ``negatives`` rows of other labels that
    score at most as high, and at least ``share`` percent as high: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    A row whose id, label or vector is NULL, or whose vector is empty or holds NULL, NaN
    or infinity, takes no part. Shorter vectors count as filled up with zeros. Rows that
    repeat an id count each, but never as positives of an anchor with that id; an
    anchor that repeats is asked for once, with its least vector. Other columns are ignored.
    """
    x = F.col(vector_col).cast("array<double>")
    plain = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(x) > 0) & F.forall(x, plain)).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.transform(x, lambda v: F.floor(v * scale).cast("bigint")).alias("vector"))
    asked = anchors.select(F.col(id_col).cast("bigint").alias("id")).distinct()
    asked = stash(rows.join(asked, "id").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"), "anchors")
    rows = stash(rows, "vectors")
    n_asked, n_rows = max(1, math.ceil(asked.count() / ANCHOR_BLOCK)), max(1, math.ceil(rows.count() / ROW_BLOCK))

    def dealt(df, own, own_blocks, other, other_blocks):
        """Every row in a block of its own kind, once for each block of the other kind."""
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))})

    left = dealt(asked, "a", n_asked, "r", n_rows).groupBy("a", "r")
    right = dealt(rows, "r", n_rows, "a", n_asked).groupBy("a", "r")
    keys = left.cogroup(right).applyInArrow(_candidates(positives, negatives, share), KEYS)
    order = keys.repartition("anchor").sortWithinPartitions("anchor", "down", "id")
    return order.mapInArrow(_streamed(positives, negatives, share), MINED)
