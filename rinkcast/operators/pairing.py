"""From team rows to one matchup row per game.

``assign_sides`` numbers each game's rows and keeps two: row 0 is 'home' and
row 1 'away'. By default the order is team id, as in a log sorted by game and
team, so 'home' means the lower id; pass another order (for example a flag from
the schedule) to use the real home team. ``pair_games`` pivots the two rows into
one row and drops games that do not have exactly one row per side.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rinkcast.functions.columns import nan_as_null
from rinkcast.operators.rolling import MEANS, TIE
from rinkcast.schemas import BASE_STATS, ROLLING_STATS, WINDOWS, avg_columns, avg_name

# Tasks receive these functions with the job, so executors needn't have the package.
register_pickle_by_value(sys.modules[__name__])

SIDE_NAMES = ("home", "away")
ROLLING_KEYS = ["game_id", "team_id", "team_name", "game_date"]
COPIES = "__copies"


def _rank_sides(df: DataFrame, order, game: str) -> DataFrame:
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    w = Window.partitionBy(game).orderBy(*[F.col(o).asc_nulls_last() for o in order], tie)
    return df.withColumn("__rank", F.row_number().over(w))


def _keep_sides(ranked: DataFrame) -> DataFrame:
    return (ranked.filter(F.col("__rank") <= 2)
            .withColumn("team_row_number", (F.col("__rank") - 1).cast("bigint"))
            .withColumn("side", F.when(F.col("__rank") == 1, "home").otherwise("away"))
            .drop("__rank"))


def assign_sides(df: DataFrame, order=("team_id", "loaded_at"), game: str = "game_id") -> DataFrame:
    """Add ``team_row_number`` (0, 1) and ``side`` ('home', 'away'); drop later rows.

    Rows are ordered by ``order`` ascending with nulls last; exact ties are broken
    by a hash of the row so reruns agree. Filtering the raw rank lets Spark apply
    a per-game limit before the window.
    """
    return _keep_sides(_rank_sides(df, order, game))


def attach_rolling(sided: DataFrame, rolling: DataFrame, keys=ROLLING_KEYS,
                   columns=None) -> DataFrame:
    """Left-join stored rolling means on ``keys``, NULL matching NULL.

    A side row whose key appears k times on the right yields k rows, which
    ``pair_games`` then rejects; a row without a match keeps NULL means.
    """
    columns = columns or avg_columns()
    right = rolling.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *columns)
    cond = None
    for k in keys:
        c = sided[k].eqNullSafe(right[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = sided.join(right, cond, "left")
    return joined.drop(*[f"__r_{k}" for k in keys])


def pair_games(sided: DataFrame, base=BASE_STATS, stats=ROLLING_STATS, windows=WINDOWS,
               game: str = "game_id") -> DataFrame:
    """Pivot two side rows into one game row, then add home-minus-away differences.

    Each side gets ``<side>_<base>``, ``<side>_rolling_<stat>_avgN`` and
    ``<side>_rolling_team_row_number``. A game is kept only with exactly two rows,
    one per side, and no row standing for several copies (``__copies`` > 1, as
    when a repeated rolling key would duplicate it in a join).
    """
    rolled = [avg_name(s, n) for n in windows for s in stats]
    copies = F.col(COPIES) if COPIES in sided.columns else F.lit(1)
    per_game = Window.partitionBy(game)
    in_order = per_game.orderBy("team_row_number")
    rn = F.col("team_row_number")
    columns = base + rolled
    # The away row is the next row of the game: a frameless offset lookup
    # within the game partition, so pairing needs neither a join nor a sort
    # aggregate over string columns.
    checked = sided.filter(F.col(game).isNotNull()).withColumns({
        "__rows": F.count(F.lit(1)).over(per_game),
        "__lo": F.min(rn).over(per_game),
        "__hi": F.max(rn).over(per_game),
        "__copies_total": F.sum(copies).over(per_game),
        **{f"__next_{c}": F.lead(c, 1).over(in_order) for c in columns},
        "__next_rn": F.lead(rn, 1).over(in_order),
    })
    valid = checked.filter((F.col("__rows") == 2) & (F.col("__lo") == 0) & (F.col("__hi") == 1) &
                           (F.col("__copies_total") == 2) & (rn == 0))
    home, away = SIDE_NAMES
    cols = [F.col(game)]
    cols += [F.col(c).alias(f"{home}_{c}") for c in base]
    cols += [F.col(c).alias(f"{home}_rolling_{c}") for c in rolled]
    cols.append(rn.alias(f"{home}_rolling_team_row_number"))
    cols += [F.col(f"__next_{c}").alias(f"{away}_{c}") for c in base]
    cols += [F.col(f"__next_{c}").alias(f"{away}_rolling_{c}") for c in rolled]
    cols.append(F.col("__next_rn").alias(f"{away}_rolling_team_row_number"))
    return matchup_differences(valid.select(*cols), stats, windows)


def matchup_differences(paired: DataFrame, stats=ROLLING_STATS, windows=WINDOWS) -> DataFrame:
    """Add ``matchup_<stat>_avgN`` = home minus away, NULL if either side is NULL."""
    diffs = {}
    for s in stats:
        for n in windows:
            c = avg_name(s, n)
            diffs[f"matchup_{c}"] = F.col(f"home_rolling_{c}") - F.col(f"away_rolling_{c}")
    return paired.withColumns(diffs)


def model_columns(base=BASE_STATS, stats=ROLLING_STATS, windows=WINDOWS) -> list[str]:
    """The matchup table's columns, in order (103 with the defaults)."""
    cols = ["game_id"]
    for side in SIDE_NAMES:
        cols += [f"{side}_{c}" for c in base]
        cols += [f"{side}_rolling_{avg_name(s, n)}" for n in windows for s in stats]
        cols.append(f"{side}_rolling_team_row_number")
    cols += [f"matchup_{avg_name(s, n)}" for s in stats for n in windows]
    return cols


def pair_rolled_rows(rolling_full: DataFrame, side_order=("team_id", "loaded_at"),
                     keys=ROLLING_KEYS, base=BASE_STATS) -> DataFrame:
    """Matchup rows straight from a table holding base columns and rolling means.

    Equivalent to numbering sides, joining the table's own rolling means back on
    ``keys`` and pairing, but join-free: a row whose key occurs k times would be
    repeated k times by that join, so games where a side's key recurs are dropped.
    Spark deals out the rows by game and sorts them; tasks pair whole batches of them.
    The means may also come in one column, as ``prior_rolling_means`` gives them with ``together`` or ``complete``. With
    the latter, only games with all means of both sides are returned. Sides that lack one still take part.
    Of both sides' own statistics, only those in ``base`` are moved and returned.
    """
    rolled = avg_columns()
    rows = nan_as_null(rolling_full.filter(F.col("game_id").isNotNull()), [c for c in BASE_STATS if c in rolling_full.columns])
    # The hash of one struct is that of its fields, in shorter generated code. An array has the hash of its values.
    if TIE not in rows.columns:
        rows = rows.withColumn(TIE, F.xxhash64(F.struct(*rows.columns)))
    means = F.col(MEANS) if MEANS in rows.columns else F.array(*rolled)
    kept = ["game_id", *base]
    others = [c for c in dict.fromkeys([*keys, *side_order]) if c not in kept]
    sides = rows.select(*kept, means.alias(MEANS), *others, TIE)
    ordered = sides.repartition("game_id").sortWithinPartitions("game_id", *[F.col(o).asc_nulls_last() for o in side_order], TIE)
    ordered = ordered.select(*kept, MEANS, *[k for k in keys if k not in kept])
    # The whole result comes from the tasks: a projection to this many columns is slow in Spark's generated code.
    types = {f"{side}_{c}": rows.schema[c].dataType for side in SIDE_NAMES for c in base}
    types |= {"game_id": rows.schema["game_id"].dataType, **{f"{side}_rolling_team_row_number": LongType() for side in SIDE_NAMES}}
    schema = StructType([StructField(c, types.get(c, DoubleType())) for c in model_columns(base)])
    return ordered.mapInArrow(_first_two(len(base), [rolled.index(avg_name(s, n)) for s in ROLLING_STATS for n in WINDOWS],
                                         [ordered.columns.index(k) for k in keys if k != "game_id"]), schema)


def _first_two(base: int, compared: list[int], keys: list[int]):
    """One matchup row per game of sorted rows, from its first two.

    Rows hold the game's id, ``base`` columns and the means, as an array or its bytes. ``compared`` tells the order of the
    differences between means, ``keys`` where the rest of a row's key stands. Games with one row are left out, those where the key of
    one of the two rows recurs, and those where one of the two has no means at all.
    """
    kept = 2 + base

    def same(column: pa.Array, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        left, right = column.take(pa.array(i)), column.take(pa.array(j))
        equal = pc.fill_null(pc.equal(left, right), False)
        return pc.or_(equal, pc.and_(left.is_null(), right.is_null())).to_numpy(zero_copy_only=False)

    def run(batches):
        # The first two rows of the game that may go on in the next batch, and whether a key has recurred in it.
        held, recurred = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            game, place = batch.column(0), np.arange(batch.num_rows)
            new = np.append(True, pc.not_equal(game[1:], game[:-1]).to_numpy(zero_copy_only=False))
            starts = np.flatnonzero(new)
            number = np.cumsum(new) - 1
            first = starts[number]
            bad = np.zeros(len(starts), bool)
            bad[0] = recurred
            for side in (0, 1):
                later = place[place - first > side]
                match = np.ones(len(later), bool)
                for column in (batch.column(i) for i in keys):
                    match &= same(column, later, first[later] + side)
                bad[number[later[match]]] = True
            sizes = np.diff(np.append(starts, len(place)))
            held, recurred = batch.slice(starts[-1], min(sizes[-1], 2)), bad[-1]
            yield pairs(batch, starts[:-1][(sizes > 1)[:-1] & ~bad[:-1]])
        if held is not None and held.num_rows == 2 and not recurred:
            yield pairs(held, np.array([0]))

    def pairs(batch: pa.RecordBatch, homes: np.ndarray) -> pa.RecordBatch:
        described = batch.column(kept - 1).is_valid().to_numpy(zero_copy_only=False)
        homes = homes[described[homes] & described[homes + 1]]
        sides, means = [], []
        for side in (0, 1):
            *row, listed = batch.select(range(kept)).take(pa.array(homes + side)).columns
            values = np.frombuffer(b"".join(listed.to_pylist())) if pa.types.is_binary(listed.type) else listed.flatten().to_numpy(zero_copy_only=False)
            means.append(values.reshape(len(homes), len(compared)))
            sides.append([*row[1:], *[pa.array(m, from_pandas=True) for m in means[-1].T], pa.array(np.full(len(homes), side))])
        home, away = (m.T[compared] for m in means)
        missing = np.isnan(home) | np.isnan(away)
        with np.errstate(invalid="ignore"):
            differences = [pa.array(d, mask=m) for d, m in zip(home - away, missing)]
        columns = [batch.column(0).take(pa.array(homes)), *sides[0], *sides[1], *differences]
        return pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])
    return run


def label_home_win(df: DataFrame, home: str = "home_goals_for", away: str = "away_goals_for",
                   label: str = "home_team_win") -> DataFrame:
    """1 when the home side scored more goals; ties and missing goals give 0."""
    return df.withColumn(label, F.when(F.col(home) > F.col(away), 1).otherwise(0).cast("int"))


__all__ = ["assign_sides", "attach_rolling", "pair_games", "matchup_differences",
           "model_columns", "pair_rolled_rows", "label_home_win"]
