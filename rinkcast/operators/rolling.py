"""Prior-game rolling means per team, safe against hot keys.

A row's mean covers the N rows immediately before it in its team's order, never
the row itself, and is NULL unless all N values are present. This keeps the
current game's outcome out of its own features.

Scale: a plain ``Window.partitionBy(team)`` sends each team to one task, and a
touring side that plays in every league can hold a large share of all rows. So
long teams are split into contiguous chunks of their order, in the same shuffle that
deals out the teams. A small sample of rows marks places in each team's order. Every
so many marks a new chunk begins, and the rows from the last few marks before it are
sent to it as well. At least as many rows lie there as there are marks, so a chunk
always has the rows that its first means look back on.

Spark deals out and sorts the rows. A task then reads them in batches, and NumPy forms the
means of a whole batch at once.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from rinkcast.functions.columns import nan_to_null
from rinkcast.operators.ordering import count_not_above
from rinkcast.schemas import ROLLING_STATS, WINDOWS, avg_name

# Tasks receive these functions with the job, so executors needn't have the package.
register_pickle_by_value(sys.modules[__name__])

_CHUNK = "__chunk"
_COPY = "__copy"
_GROUP = "__group"
_MARKS = "__marks"

#: Holds all means of a row in one value, where they are passed on together.
MEANS = "__means"

#: A hash of the whole row, which ranks rows that tie otherwise.
TIE = "__tie"

#: Marks from one chunk of a team to the next.
CHUNK_MARKS = 64


def _asc(order) -> list[Column]:
    return [F.col(o).asc_nulls_last() for o in order] + [F.col(TIE).asc()]


def _desc(order) -> list[Column]:
    return [F.col(o).desc_nulls_first() for o in order] + [F.col(TIE).desc()]


def prior_rolling_means(
    df: DataFrame,
    stats=ROLLING_STATS,
    windows=WINDOWS,
    key: str = "team_id",
    order=("game_id", "loaded_at"),
    name=avg_name,
    marks: int | None = None,
    chunk_marks: int = CHUNK_MARKS,
    columns=None,
    together: bool = False,
    complete: bool = False,
) -> DataFrame:
    """Add ``name(stat, n)`` = mean of ``stat`` over the key's previous ``n`` rows.

    ``order`` lists column names, sorted ascending with nulls last. NaN counts as
    missing inside windows. Rows with a NULL key get NULL means and enter no
    window. Rows tying on the whole order are ranked by a hash of the row, so reruns
    agree, and stay in one chunk. ``columns`` lists the columns to return beside the means, all by default.
    With ``together``, the means of a row come as one array column, ``MEANS``: moving one column costs less than moving 24.
    With ``complete``, that column holds the bytes of the array, which Spark copies as a whole, or NULL if a mean is missing,
    and the hash of the row follows as ``TIE``.

    By default ``marks`` is chosen so that a chunk holds about as many rows as an average
    shuffle partition. Results don't depend on it.
    """
    longest = max(windows)
    if chunk_marks <= longest:
        raise ValueError("a chunk must span more marks than a window has rows")
    originals = df.columns
    marks = marks or chunk_marks * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct(*[f(F.col(c)).alias(f"{i}{c}") for c in order for i, f in enumerate((F.isnull, lambda x: x))])
    # The lowest hashes are an even sample of a fixed size, so the marked table can be broadcast.
    sample = df.filter(F.col(key).isNotNull()).select(key, place.alias("place")).orderBy(F.xxhash64(key, "place")).limit(marks)
    marked = sample.groupBy(F.col(key).alias("__key")).agg(F.sort_array(F.collect_set("place")).alias(_MARKS)).filter(
        F.size(_MARKS) >= chunk_marks - longest)
    passed = F.col("__passed")
    own = F.floor(passed / chunk_marks).cast("int")
    chunks = (F.when(F.col(key).isNull(), F.array(F.pmod(F.col(TIE), F.lit(1 << 20)).cast("int")))
              .when(passed.isNull(), F.array(F.lit(0)))
              .when(passed % chunk_marks >= chunk_marks - longest, F.array(own, own + 1))
              .otherwise(F.array(own)))
    rows = df.withColumn(TIE, F.xxhash64(*originals)).join(F.broadcast(marked), F.col(key) == F.col("__key"), "left")
    rows = rows.withColumn("__passed", F.when(F.col(_MARKS).isNotNull(), count_not_above(F.col(_MARKS), place, marks)))
    columns = originals if columns is None else list(columns)
    needed = [c for c in originals if c in {*columns, *stats, *order, key}]
    rows = rows.select(*needed, TIE, F.posexplode(chunks).alias(_COPY, _CHUNK))
    rows = rows.repartition(key, _CHUNK).sortWithinPartitions(key, _CHUNK, *_asc(order))
    group = F.when(F.col(key).isNotNull(), F.concat_ws(" ", F.col(_CHUNK), F.col(key).cast("string"))).alias(_GROUP)
    given = columns + [s for s in stats if s not in columns]
    fields = [df.schema[c] for c in columns]
    if complete:
        fields, given = [*fields, StructField(TIE, LongType())], [*columns, TIE, *given[len(columns):]]
        means, form = [StructField(MEANS, BinaryType())], lambda m: [mean_bytes(np.stack(m, axis=1))]
    elif together:
        means, form = [StructField(MEANS, ArrayType(DoubleType()))], lambda m: [mean_arrays(np.stack(m, axis=1))]
    else:
        means, form = [StructField(name(s, n), DoubleType()) for n in windows for s in stats], lambda m: [pa.array(x, from_pandas=True) for x in m]
    step = _prior_means(len(fields), [given.index(s) for s in stats], windows, form)
    return rows.select(*given, group, _COPY).mapInArrow(step, StructType(fields + means))


def mean_arrays(means: np.ndarray) -> pa.ListArray:
    """One array per row of ``means``; NaN becomes NULL."""
    ends = np.arange(len(means) + 1, dtype=np.int32) * means.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(means.ravel(), from_pandas=True))


def mean_bytes(means: np.ndarray) -> pa.Array:
    """The bytes of each row of ``means``, NULL where one of them is NaN."""
    ends = np.arange(len(means) + 1, dtype=np.int32) * means.shape[1] * 8
    packed = pa.Array.from_buffers(pa.binary(), len(means), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(means))])
    return pc.if_else(pa.array(~np.isnan(means).any(axis=1)), packed, pa.scalar(None, pa.binary()))


def _prior_means(kept: int, stats: list[int], windows, form):
    """Adds to the first ``kept`` columns the means of the columns ``stats`` over the rows before each one.

    ``form`` makes the columns to return of the list of means.

    Rows come sorted, with their group and copy number last. Rows of other groups, or without
    one, are in no window. Extra copies are looked back on only.
    """
    longest = max(windows)

    def run(batches):
        before, last, seen = None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            *columns, group, copy = batch.columns
            x = np.stack([columns[i].to_numpy(zero_copy_only=False).astype(float) for i in stats])
            size = x.shape[1]
            # The last rows of the batch before come first, so that windows reach back into it.
            x = np.hstack([np.full((len(x), longest), np.nan) if before is None else before, x])
            # How many rows of its group come before each row.
            new = np.append(group[0].as_py() != last, pc.fill_null(pc.not_equal(group[1:], group[:-1]), True).to_numpy(zero_copy_only=False))
            place = np.arange(size)
            passed = place - np.maximum.accumulate(np.where(new, place, -seen))
            before, last, seen = x[:, -longest:], group[-1].as_py(), int(passed[-1]) + 1
            grouped = group.is_valid().to_numpy(zero_copy_only=False)
            means = []
            for n in windows:
                total = sum(x[:, longest - i:longest - i + size] for i in range(n, 0, -1)) / n
                means += list(np.where(grouped & (passed >= n), total, np.nan))
            means = form(means)
            found = pa.RecordBatch.from_arrays(columns[:kept] + means, names=[str(i) for i in range(kept + len(means))])
            own = pc.equal(copy, 0)
            yield found if pc.all(own).as_py() else found.filter(own)
    return run


def trailing_means(
    df: DataFrame,
    stats=ROLLING_STATS,
    windows=WINDOWS,
    key: str = "team_id",
    order=("game_id", "loaded_at"),
    name=avg_name,
) -> DataFrame:
    """Per key, the means of each statistic over its last ``n`` rows, current row included.

    This is the average the key's next row would receive. Only the last
    ``max(windows)`` rows per key cross the shuffle: the top-k filter becomes a
    partial group limit on the map side, so a hot key costs no more than others.
    """
    longest = max(windows)
    originals = df.columns
    tie = F.xxhash64(*[F.col(c) for c in originals])
    ranked = (df.filter(F.col(key).isNotNull())
              .withColumn(TIE, tie))
    ranked = ranked.withColumn("__rn", F.row_number().over(
        Window.partitionBy(key).orderBy(*_desc(order))))
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("games"), F.max(order[0]).alias("last_" + order[0]))
    tail = ranked.filter(F.col("__rn") <= longest)
    aggs = []
    for n in windows:
        for s in stats:
            v = F.when(F.col("__rn") <= n, nan_to_null(F.col(s).cast("double")))
            aggs.append(F.when((F.count(v) == n), F.avg(v)).alias(name(s, n)))
    means = tail.groupBy(key).agg(*aggs)
    return counts.join(means, key)
