"""Scalar column expressions: missing values, seasons, null-safe keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(c: Column) -> Column:
    """NULL where the value is NaN; pandas treats both as missing."""
    return F.when(~F.isnan(c), c)


def nan_as_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all floating) columns."""
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (DoubleType, FloatType))}
    cols = [c for c in (columns or df.columns) if c in floating]
    if not cols:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols})


def season_label(game_id: Column) -> Column:
    """``1996_97`` for a game id starting 1996; NULL unless it starts with four digits."""
    year = F.regexp_extract(game_id, r"^([0-9]{4})", 1)
    nxt = F.lpad(((year.cast("int") + 1) % 100).cast("string"), 2, "0")
    return F.when(year != "", F.concat(year, F.lit("_"), nxt))
