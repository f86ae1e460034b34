"""Even output shards that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.session import stash

UNITS = 1 << 16


def _fits(ends: list[int], begin: int, shards: int, capacity: int) -> bool:
    """Whether the groups from ``begin`` fit into ``shards`` shards, filling each as far as it goes."""
    for _ in range(shards):
        begin = bisect_right(ends, ends[begin] + capacity) - 1
        if begin == len(ends) - 1:
            return True
    return begin == len(ends) - 1


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of every shard but the first, so that the largest shard is as small as can be.

    The smallest feasible capacity is found by binary search. Within it, each
    shard ends where the rest is shared most evenly. Groups keep their order and
    aren't divided. Without groups, or with fewer than shards, the last are empty.
    """
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, 0, shards, middle) else (middle + 1, high)
    cuts, begin = [], 0
    for left in range(shards - 1, 0, -1):
        furthest = bisect_right(ends, ends[begin] + low) - 1
        fair = ends[begin] + (ends[-1] - ends[begin]) / (left + 1)
        cut = bisect_left(ends, fair)
        if cut and fair - ends[cut - 1] < ends[cut] - fair:
            cut -= 1
        cut = min(max(cut, min(begin + 1, len(sizes))), furthest)
        begin = cut if _fits(ends, cut, left, low) else furthest
        cuts.append(begin)
    return cuts


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal every document to one of ``shards`` shards of nearly equal bytes.

    A document's size is its text in UTF-8 plus one separator. Documents are
    ordered by a 16-bit hash of the text; those that share it form one atomic
    group, so copies stay together, and the table of group sizes has at most
    65,536 rows however large the input is. Contiguous runs of groups become
    shards by ``contiguous_cuts``.

    Returns one row per input row: id, ``size``, ``text_crc32``, ``law``
    ('bytes'), ``shard``, ``slot`` (position in the shard, from 0, without gaps)
    and ``grown_shard`` (NULL: adding a shard moves the cuts). A NULL text counts
    as empty. Copies of one text that outweigh a fair share make their shard larger.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stash(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(UNITS)).cast("int").alias("unit")), "sizes")
    weights = {r["unit"]: (r["size"], r["n"]) for r in
               rows.groupBy("unit").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    units = sorted(weights)
    cuts = [units[c] if c < len(units) else UNITS for c in contiguous_cuts([weights[u][0] for u in units], shards)]
    bounds = F.array(*[F.lit(c) for c in cuts]) if cuts else F.expr("array()").cast("array<int>")
    # Rows of a shard are numbered in bins of evenly dealt ids; both the bins and the rows in each
    # grow with the square root of the table.
    bins = isqrt(sum(n for _, n in weights.values())) + 1
    dealt = rows.withColumns({"shard": F.size(F.filter(bounds, lambda c: c <= F.col("unit"))),
                              "bin": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(bins))})
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("id", "text_crc32"))
    return dealt.withColumn("place", place).join(offsets, ["shard", "bin"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
