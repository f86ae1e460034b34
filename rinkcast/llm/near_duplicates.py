"""Near-duplicate documents by MinHash with tensored table keys.

Plain banding with 81 tables of 6 rows needs 486 minhashes a document. Here two
collections of 9 short keys are computed, each of 3 minhashes, and the 81 table
keys are all pairs of one key from either collection: 54 minhashes in all. Two
sets that overlap by 0.8 share a table with probability above 0.996, by 0.85
above 0.9993. Candidates are confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.components import connected_components
from rinkcast.llm.words import hashed_rows, mix, shingle_sets, with_id
from rinkcast.session import stash

COLLECTION = 9
KEY_HASHES = 3
#: Shingles in a block of classes that one task compares with another block; each class counts for some more.
BLOCK_WEIGHT, MEMBER_WEIGHT = 1 << 16, 128
#: Shingles looked at together when sets are compared.
TERMS = 4096
#: Tasks over which the members of one home are spread when they are dealt into blocks.
SALTS = 32


def _table_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of table keys for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values = np.concatenate(sets)
    rng = np.random.default_rng(2024)
    factors = rng.integers(1, 1 << 63, (2, COLLECTION, KEY_HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    short = np.zeros((2, COLLECTION, len(sets)), np.uint64)
    for side in range(2):
        for key in range(COLLECTION):
            for factor in factors[side, key]:
                least = np.minimum.reduceat(values * factor, starts)
                short[side, key] = mix(short[side, key] ^ least)
    tables = np.arange(COLLECTION * COLLECTION, dtype=np.uint64).reshape(COLLECTION, COLLECTION, 1)
    pairs = short[0][:, None] * np.uint64(0x9E3779B97F4A7C15) + short[1][None] + tables
    return mix(pairs).reshape(-1, len(sets)).T


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _described(words: int, keyed: bool):
    def run(batches):
        for batch in batches:
            for first, last, hashes, rows in hashed_rows(batch.column(1)):
                sets = shingle_sets(hashes, rows, words)
                ids = batch.column(0).slice(first, last - first)
                sizes = np.array([len(s) for s in sets], np.int64)
                classes = np.zeros(len(sets), np.uint64)
                full = np.flatnonzero(sizes)
                third = [np.empty(0, np.uint64)] * len(sets) if keyed else sets
                if len(full):
                    some = [sets[i] for i in full]
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    classes[full] = mix(np.add.reduceat(mix(np.concatenate(some)), starts) + sizes[full].astype(np.uint64))
                    if keyed:
                        for i, keys in zip(full, _table_keys(some)):
                            third[i] = keys
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array(classes.view(np.int64)), _lists(third)],
                    names=["id", "n_shingles", "class", "values"])
    return run


def _describe(docs: DataFrame, words: int, keyed: bool) -> DataFrame:
    return docs.mapInArrow(_described(words, keyed),
                           with_id(docs, "n_shingles bigint, class bigint, values array<bigint>"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets overlap enough."""
    left = sets.select(F.col("class").alias("u"), F.col("values").alias("a"))
    right = sets.select(F.col("class").alias("v"), F.col("values").alias("b"))
    sized = pairs.join(left, "u").join(right, "v").filter(
        F.least(F.size("a"), F.size("b")) * 100 >= F.greatest(F.size("a"), F.size("b")) * percent)
    return sized.withColumn("shared", F.size(F.array_intersect("a", "b"))).filter(
        F.col("shared") * 100 >= (F.size("a") + F.size("b") - F.col("shared")) * percent).select("u", "v")


def _homes(live: DataFrame) -> DataFrame:
    """The home of each class: of the classes it meets, one that shares most tables with others.

    Altered copies of one text nearly all have one home, a class close to that text.
    """
    sizes = live.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    shared = live.join(sizes, "key").groupBy("class").agg(F.sum("size").alias("met"))
    ranked = live.join(shared, "class").select("key", "class", F.struct("met", "class").alias("rank"))
    heads = ranked.groupBy("key").agg(F.max("rank").alias("head"))
    return ranked.join(heads, "key").groupBy("class").agg(F.max("head")["class"].alias("home"))


def _overlapping(percent: int):
    def run(table: pa.Table) -> pa.Table:
        classes = table["class"].to_numpy()
        lists = table["values"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        _, term, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)[counts[term] > 1]
        term = (np.cumsum(counts > 1) - 1)[term[counts[term] > 1]]
        order = np.argsort(term)
        owner, term = owner[order], term[order]
        shared = np.zeros((len(sizes), len(sizes)), np.float32)
        for first in range(0, int(term[-1]) + 1 if len(term) else 0, TERMS):
            a, b = np.searchsorted(term, [first, first + TERMS])
            has = np.zeros((len(sizes), TERMS), np.float32)
            has[owner[a:b], term[a:b] - first] = 1
            shared += has @ has.T
        shared = shared.astype(np.int64)
        linked = shared * 100 >= (sizes[:, None] + sizes - shared) * percent
        np.fill_diagonal(linked, True)
        label, before = np.arange(len(sizes)), None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label, len(sizes)).min(axis=1)
        moved = label != np.arange(len(sizes))
        return pa.table({"u": classes[moved], "v": classes[label[moved]]})
    return run


def _links_at_home(homes: DataFrame, near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect all overlapping classes of one home.

    ``near`` holds the links of classes with their home itself. Members of a home
    are dealt into blocks of bounded size, and each task compares two blocks.
    Pairs of blocks that are linked with the home are connected already and left out.
    """
    linked = near.select(F.col("u").alias("class"), F.lit(True).alias("linked"))
    members = homes.join(linked, "class", "left").join(sets, "class").select(
        "home", "class", "values", (F.col("linked").isNotNull() | (F.col("class") == F.col("home"))).alias("linked"),
        F.pmod(F.xxhash64("class"), F.lit(SALTS)).alias("salt"))
    weight = F.size("values") + MEMBER_WEIGHT
    blocks = lambda rows: F.ceil(F.sum(F.when(rows, weight).otherwise(0)) / BLOCK_WEIGHT)
    counts = members.groupBy("home").agg(
        blocks(~F.col("linked")).alias("apart"), blocks(F.col("linked")).alias("close"),
        F.count(F.lit(1)).alias("members")).filter("apart > 0 and members > 1").withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    every = F.col("apart") + F.col("close")
    block = F.when(F.col("linked"), F.col("apart") + F.pmod(F.xxhash64("class"), "close")).otherwise(
        F.pmod(F.xxhash64("class"), "apart"))
    others = F.sequence(F.lit(0).cast("bigint"), F.when(F.col("linked"), F.col("apart")).otherwise(every) - 1)
    dealt = members.join(counts, ["home", "salt"]).withColumn("block", block).withColumn("every", every).select(
        "home", "class", "values", "block", "every", F.explode(others).alias("other")).filter(
        "block <> other or every = 1").select(
        "home", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "class", "values")
    return dealt.groupBy("home", "first", "second").applyInArrow(_overlapping(percent), "u bigint, v bigint")


def _linked_classes(live: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Components of classes linked through shared tables: (vertex, component), or None.

    Classes are compared with their home, then with the others of that home.
    Few tables hold classes of several homes. Each of those names some classes
    outside its most common home in every round; they are compared with all
    members of other homes and components, and leave the table. So every pair of
    a table is either compared or already connected.
    """
    homes = stash(_homes(live), "homes")
    near = stash(_confirmed(homes.filter("class <> home").toDF("u", "v"), sets, percent), "links")
    found = stash(near.unionByName(_links_at_home(homes, near, sets, percent)), "links")
    labels = None if found.isEmpty() else connected_components(found)
    mixed = live.join(homes, "class").groupBy("key").agg(
        F.min("home").alias("least"), F.max("home").alias("most")).filter("least < most").select("key")
    live = stash(live.join(mixed, "key").join(homes, "class"), "tables")
    slots = 4
    while True:
        state = live.withColumn("component", F.col("class")) if labels is None else live.join(
            labels, live["class"] == labels["vertex"], "left").select(
            "key", "class", "home", F.coalesce("component", "class").alias("component"))
        parts = state.groupBy("key", "home").agg(
            F.count(F.lit(1)).alias("members"), F.min("component").alias("least"), F.max("component").alias("most"))
        open_ = parts.groupBy("key").agg(
            F.max(F.struct("members", "home"))["home"].alias("main"), F.count(F.lit(1)).alias("homes"),
            F.min("least").alias("least"), F.max("most").alias("most")).filter("homes > 1 and least < most")
        state = stash(state.join(open_.select("key", "main"), "key"), "tables")
        if state.isEmpty():
            return labels
        centres = state.filter("home <> main").groupBy("key", F.pmod(F.xxhash64("class"), F.lit(slots)).alias("slot")).agg(
            F.min(F.struct("class", "home", "component")).alias("c")).select("key", "c")
        pairs = state.join(centres, "key").filter("home <> c.home and component <> c.component").select(
            F.least("class", "c.class").alias("u"), F.greatest("class", "c.class").alias("v")).distinct()
        links = stash(_confirmed(pairs, sets, percent), "links")
        if not links.isEmpty():
            found = found.unionByName(links)
            labels = connected_components(found)
        live = state.select("key", "class", "home").join(
            centres.select("key", F.col("c.class").alias("class")), ["key", "class"], "left_anti")
        slots *= 4


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word-shingle sets overlap by ``percent`` or more.

    Words are runs of bytes other than space and tab to carriage return, with A-Z
    lower-cased. A document's set holds its distinct shingles of ``words`` words;
    a shorter document has one shingle, its whole word sequence. Sets are linked
    when 100 * intersection >= percent * union.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    least id reachable by links, itself included) and ``kept`` (it is that id).
    A NULL, empty or blank text has no shingles and is linked with nothing.
    Rows with equal sets are one class, compared once, so copies cost one row
    each. Rows that repeat an id are kept as they are. Other columns are ignored.
    Sets are told apart by 64-bit hashes.
    """
    text = F.col(text_col).cast("string")
    # The text's hash finds a row again whose id is NULL or repeated.
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash")).alias("id"), text.alias("text"))
    described = stash(_describe(texts, words, keyed=True).select("id.*", "n_shingles", "class", "values"), "signatures")
    filled = described.filter("n_shingles > 0")
    classes = stash(filled.groupBy("class").agg(
        F.min("id").alias("least_id"), F.max(F.struct("id", "text_hash")).alias("source")), "classes")
    keyed = filled.select("class", F.explode("values").alias("key"))
    met = keyed.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).filter("least < most").select("key")
    live = stash(keyed.join(met, "key").select("key", "class").distinct(), "tables")
    wanted = live.select("class").distinct().join(classes, "class").select("source", "class")
    source = texts["id.id"].eqNullSafe(wanted["source.id"]) & (texts["id.text_hash"] == wanted["source.text_hash"])
    sets = stash(_describe(texts.join(wanted, source, "left_semi"), words, keyed=False)
                 .join(wanted.select("class"), "class", "left_semi").dropDuplicates(["class"]), "sets")
    labels = _linked_classes(live, sets, percent)
    if labels is not None:
        joined = classes.select("class", "least_id").join(labels, classes["class"] == labels["vertex"], "left").select(
            "class", "least_id", F.coalesce("component", "class").alias("component"))
        least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
        classes = joined.join(least, "component").select("class", "component_id")
    else:
        classes = classes.select("class", F.col("least_id").alias("component_id"))
    alone = described.filter("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return filled.join(classes, "class").select("id", "n_shingles", "component_id").unionByName(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
