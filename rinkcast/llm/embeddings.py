"""Near-duplicate vectors by randomised-rotation binary codes.

A vector is rotated by a random orthogonal matrix and reduced to the signs of
its coordinates. The signs serve twice. Groups of them are table keys that close
vectors share, and all of them, with a stored correction factor, give an unbiased
estimate of an inner product with an error bound. Only pairs whose upper bound
reaches the threshold are recomputed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.components import connected_components
from rinkcast.session import stash

#: Vectors at the least linked cosine of 0.98 differ in a sign with probability 0.064. They share one
#: of 24 keys of 16 signs with probability above 0.9999.
TABLES, KEY_BITS = 24, 16
#: Rows of one table compared at once; a larger table is compared block by block.
BLOCK = 1024
#: Width of the confidence bound in standard errors.
SPREAD = 4.0


def rotation(size: int, seed: int, width: int | None = None) -> np.ndarray:
    """Random orthogonal blocks that turn ``size`` coordinates into ``width``."""
    rng, blocks = np.random.default_rng(seed), []
    for _ in range(-(-(width or size) // size)):
        q, r = np.linalg.qr(rng.standard_normal((size, size)))
        blocks.append(q * np.sign(np.diag(r)))
    return np.concatenate(blocks, axis=1)[:, :width or size]


def table_keys(units: np.ndarray) -> np.ndarray:
    """The key of each unit vector (rows) in each table (columns)."""
    signs = units @ rotation(units.shape[1], 5, TABLES * KEY_BITS) > 0
    return signs.reshape(len(units), TABLES, KEY_BITS) @ (1 << np.arange(KEY_BITS))


def estimates(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased inner products of unit vectors from the left ones' codes, and their standard errors."""
    size = left.shape[1]
    turn = rotation(size, 11)
    turned = left @ turn
    codes = np.where(turned > 0, 1.0, -1.0) / np.sqrt(size)
    factor = np.maximum((codes * turned).sum(axis=1), 1e-6)[:, None]
    error = np.sqrt(np.maximum(1 - factor ** 2, 0) / factor ** 2 / max(1, size - 1))
    return codes @ (right @ turn).T / factor, error


def _units(column: pa.Array) -> np.ndarray:
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / largest
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_size(batch: pa.RecordBatch, column: int):
    """Row numbers of a batch by the number of components of its vectors."""
    sizes = np.array([len(v) for v in batch.column(column)])
    for size in np.unique(sizes):
        yield int(size), np.flatnonzero(sizes == size)


def _keyed(batches):
    for batch in batches:
        for size, rows in _by_size(batch, 1):
            part = batch.take(pa.array(rows))
            keys = table_keys(_units(part.column(1))) << 32 | size
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * TABLES)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))],
                                             names=["class", "keys"])


def _linked_block(rows: dict[str, np.ndarray], units: np.ndarray, least: float):
    """Links of one block pair: for each class its neighbours' weight, and enough edges to connect them."""
    same = rows["mine"][0] == rows["other"][0]
    first = np.flatnonzero(rows["side"] == 0)
    second = first if same else np.flatnonzero(rows["side"] == 1)
    if not len(first) or not len(second):
        return
    guess, error = estimates(units[first], units[second])
    a, b = np.nonzero(guess + SPREAD * error >= least)
    if same:
        a, b = a[a < b], b[a < b]
    left, right = first[a], second[b]
    close = np.einsum("ij,ij->i", units[left], units[right]) >= least
    left, right = left[close], right[close]
    if not len(left):
        return
    # A pair that several tables hold counts in the first of them.
    table, keys = rows["table"][0], table_keys(units)
    earlier = (keys[left, :table] == keys[right, :table]).any(axis=1)
    left, right = left[~earlier], right[~earlier]
    weight = np.bincount(left, rows["members"][right], len(units)) + np.bincount(right, rows["members"][left], len(units))
    least_row = np.arange(len(units))
    while True:
        lowest = least_row.copy()
        np.minimum.at(lowest, left, least_row[right])
        np.minimum.at(lowest, right, least_row[left])
        if (lowest == least_row).all():
            break
        least_row = lowest[lowest]
    linked = np.flatnonzero(weight)
    yield pa.RecordBatch.from_arrays([pa.array(rows["class"][linked]), pa.array(rows["class"][least_row[linked]]),
                                      pa.array(weight[linked].astype(np.int64))], names=["u", "v", "links"])


def _compared(least: float):
    names = ("key", "mine", "other", "side", "table", "class", "members")

    def run(batches):
        held, at = [], None
        for batch in batches:
            columns = {n: batch.column(i).to_numpy() for i, n in enumerate(names)}
            columns["vector"] = batch.column(len(names)).to_numpy(zero_copy_only=False)
            group = np.stack([columns[n] for n in names[:3]])
            cuts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if at != tuple(group[:, a]):
                    yield from finish(held)
                    held, at = [], tuple(group[:, a])
                held.append({n: v[a:b] for n, v in columns.items()})
        yield from finish(held)

    def finish(held):
        if held:
            rows = {n: np.concatenate([h[n] for h in held]) for n in held[0]}
            yield from _linked_block(rows, _units(pa.array(rows.pop("vector"))), least)

    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Vectors of the same group whose cosine is ``least_cosine`` or more.

    Returns one row per input row: the id, ``n_links`` (other rows linked to it
    directly), ``component_id`` (the least id reachable by links, itself included)
    and ``kept`` (it is that id). A row whose group or vector is NULL, or whose vector
    is empty, zero, or holds NULL, NaN or infinity, is linked with nothing. Rows with
    the same group and components are one class and are compared once. Vectors of
    different lengths aren't linked. Other columns are ignored.

    Tables are compared block by block, so no task holds more than two blocks of
    one table. Links are counted where they are found, never listed.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    plain = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.coalesce(F.col("group").isNotNull() & F.forall("vector", plain) & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Adding zero makes -0.0 equal to 0.0.
    rows = rows.withColumn("class", F.when(good, F.xxhash64("group", F.transform("vector", lambda x: x + 0.0))))
    classes = stash(rows.filter("class is not null").groupBy("class").agg(
        F.min("id").alias("least_id"), F.count(F.lit(1)).alias("members"), F.first("group").alias("group"),
        F.first("vector").alias("vector")), "vectors")
    keyed = classes.select("class", "vector").mapInArrow(_keyed, "class bigint, keys array<bigint>")
    keyed = keyed.join(classes.select("class", "group"), "class").select("class", "group", F.posexplode("keys").alias("table", "signs"))
    keyed = stash(keyed.select("class", "table", F.xxhash64("group", "table", "signs").alias("key")), "keys")
    met = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = keyed.join(met, "key").withColumns({"parts": parts, "part": F.pmod(F.xxhash64("class"), parts).cast("int")})
    # Each part meets itself and every other part of its table once.
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "class", "table", "key", F.least("part", "with").alias("mine"), F.greatest("part", "with").alias("other"),
        (F.col("part") > F.col("with")).cast("int").alias("side"))
    place = ["key", "mine", "other"]
    found = stash(dealt.join(classes.select("class", "members", "vector"), "class").repartition(*place)
                  .sortWithinPartitions(*place).select(*place, "side", "table", "class", "members", "vector")
                  .mapInArrow(_compared(least_cosine), "u bigint, v bigint, links bigint"), "links")
    labels = connected_components(found)
    counts = found.groupBy(F.col("u").alias("class")).agg(F.sum("links").alias("links"))
    joined = classes.select("class", "least_id", "members").join(
        labels.withColumnRenamed("vertex", "class"), "class", "left").join(counts, "class", "left").select(
        "class", "least_id", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class").alias("component"))
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    final = joined.join(least, "component").select("class", "n_links", "component_id")
    return rows.select("id", "class").join(final, "class", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
