"""Readers for the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table, ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def team_game_log(spark: SparkSession, base: str) -> DataFrame:
    """The archived team game log: one row per team per game, as loaded."""
    return read_table(spark, base, "team_game_log")
