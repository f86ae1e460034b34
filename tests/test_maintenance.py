import datetime
import math

import pytest
from pyspark.sql import functions as F
from rinkcast.sources.partitions import read_partitions, replace_partitions

T = datetime.datetime(2024, 5, 1, 12, 0, 0, 123456)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_failed_replacement_changes_nothing(spark, tmp_path):
    base = str(tmp_path / "set")
    table = lambda *rows: spark.createDataFrame(list(rows), "season string, n int")
    replace_partitions(base, {"a": table(("x", 1), ("y", 2)), "b": table(("x", 3))}, "season")
    broken = table(("x", 9)).withColumn("n", F.raise_error(F.lit("broken")).cast("int"))
    with pytest.raises(Exception):
        replace_partitions(base, {"a": table(("x", 8)), "b": broken}, "season")
    with pytest.raises(ValueError):
        replace_partitions(base, {"a": table(("x", 8))}, "season", ["y"])
    read = lambda name: sorted(tuple(r) for r in read_partitions(spark, base, name).collect())
    assert (read("a"), read("b")) == ([("x", 1), ("y", 2)], [("x", 3)])
    replace_partitions(base, {"a": table(), "b": table(("x", 4))}, "season", ["x"])
    assert (read("a"), read("b")) == ([("y", 2)], [("x", 4)])
