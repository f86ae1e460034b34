"""Exact global positions without funnelling rows through one task.

``Window.orderBy`` with no partition sends every row to a single task. Instead
the first order column is cut into buckets at sampled boundaries; the bucket is
a pure function of the key (a binary search in one sorted array), so a retried
task recomputes exactly the same bucket. Rows are numbered within their
bucket, and per-bucket counts, one small row per bucket, give each bucket its
starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_BUCKET = 64

#: Fewer rows than this aren't worth a task of their own.
ROWS_PER_BUCKET = 10_000


def bucket_bounds(df: DataFrame, keys, buckets: int, rows: int | None = None) -> list:
    """Up to ``buckets - 1`` increasing boundaries (tuples of ``keys``) from a bounded sample."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = rows if rows is not None else df.count()
    if rows == 0 or buckets <= 1:
        return []
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / rows)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    sample = sorted(tuple(r) for r in df.select(*keys).filter(present)
                    .sample(fraction=fraction, seed=17).collect())
    if not sample:
        return []
    cuts = [sample[(i * len(sample)) // buckets] for i in range(1, buckets)]
    return sorted(set(cuts))


def count_not_above(bounds: Column, key: Column, longest: int = 1 << 30) -> Column:
    """How many elements of the sorted array ``bounds``, of up to ``longest``, are <= ``key``.

    A binary search of fixed expression size, however many elements there are.
    """
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(longest.bit_length()))])

    def step(below: Column, jump: Column) -> Column:
        reached = F.get(bounds, below + jump - 1) <= key
        return F.when((below + jump <= F.size(bounds)) & reached, below + jump).otherwise(below)
    return F.aggregate(steps, F.lit(0), step)


def bucket_of(keys: list[Column], bounds: list) -> Column:
    """Number of boundaries <= the key tuple (NULL first key last).

    With several order columns the later ones must not be NULL.
    """
    if not bounds:
        return F.lit(0)
    tuple_of = lambda values: values[0] if len(keys) == 1 else F.struct(*[v.alias(f"k{i}") for i, v in enumerate(values)])
    listed = F.array(*[tuple_of([F.lit(v) for v in bound]) for bound in bounds])
    return F.when(keys[0].isNull(), F.lit(len(bounds))).otherwise(
        count_not_above(listed, tuple_of(keys), len(bounds)))


def in_order(df: DataFrame, key: str, *others: str) -> DataFrame:
    """The rows of ``df`` sorted by ``key``, then ``others``, ascending with nulls last.

    As ``orderBy``, which however reads all columns of all rows to find where its partitions
    begin. Here only ``key`` is read for that. Rows with the same key go to one task.
    """
    rows = df.count()
    buckets = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + rows // ROWS_PER_BUCKET)
    bucket = bucket_of([F.col(key)], bucket_bounds(df, key, buckets, rows))
    return df.repartitionById(buckets, bucket).sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in (key, *others)])


def row_index(df: DataFrame, order, name: str = "row_index", buckets: int | None = None,
              rows: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (ascending, nulls last).

    Give an order that is unique per row so positions are reproducible when a
    task is retried; rows tying on the whole order get distinct positions in
    some order.
    """
    order = [order] if isinstance(order, str) else list(order)
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = bucket_bounds(df, order, buckets, rows)
    tagged = df.withColumn("__bucket", bucket_of([F.col(c) for c in order], bounds))
    local = tagged.withColumn("__local", F.row_number().over(
        Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])) - 1)
    counts = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # At most one row per bucket: a bounded table, safe to broadcast.
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    indexed = local.join(F.broadcast(offsets.select("__bucket", "__offset")), "__bucket")
    return indexed.withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        "__bucket", "__local", "__offset")


def train_rows(n: int, train_fraction: float = 0.8) -> int:
    """Rows in the training block: floor(0.8 n), which equals n - ceil(0.2 n)."""
    return (4 * n) // 5 if train_fraction == 0.8 else int(n * train_fraction)


def chronological_split(indexed: DataFrame, n: int, index: str = "row_index",
                        train_fraction: float = 0.8) -> DataFrame:
    """Label rows 'train' below floor(0.8 n) by position, the rest 'test'. No shuffling."""
    cut = train_rows(n, train_fraction)
    return indexed.withColumn("split", F.when(F.col(index) < cut, "train").otherwise("test"))


def fold_plan(m: int, k: int | None = None) -> list[tuple[int, int, int]]:
    """Expanding time-series folds over ``m`` rows: (fold, test_start, test_end).

    k = min(5, max(2, m div 30)) and t = m div (k + 1); fold i tests
    [m - (k - i) t, m - (k - i - 1) t) and trains on every earlier row.
    """
    k = k if k is not None else min(5, max(2, m // 30))
    t = m // (k + 1)
    return [(i, m - (k - i) * t, m - (k - i - 1) * t) for i in range(k)]


def expanding_folds(train: DataFrame, m: int, index: str = "row_index", k: int | None = None) -> DataFrame:
    """One row per fold and training row used by it, with role 'train' or 'test'.

    Fold membership is arithmetic on the position: a row belongs to every fold
    whose test block ends after it, so each row is expanded into its folds
    directly, with no join against a fold table.
    """
    plan = fold_plan(m, k)
    k = len(plan)
    t = m // (k + 1)
    idx = F.col(index)
    # Smallest fold whose test block ends after the row: end_i = m - (k - 1 - i) t > idx.
    first = F.greatest(F.lit(0), F.lit(k - 1) - F.floor((F.lit(m) - idx - 1) / F.lit(t)).cast("int")) \
        if t > 0 else F.lit(k)
    rows = train.filter(idx < F.lit(m)).withColumn(
        "fold", F.explode(F.sequence(first.cast("int"), F.lit(k - 1))))
    start = F.lit(m) - (F.lit(k) - F.col("fold")) * F.lit(t)
    return rows.withColumn("role", F.when(idx >= start, "test").otherwise("train"))
