"""Tables stored by partition, of which any choice can be replaced at once.

Data folders are never changed. A manifest lists, for each table, the folder that holds
each partition. Replacing partitions writes new folders first and then one new
manifest, so readers see either all of a change or nothing of it, and untouched
partitions aren't read or written. One job at a time may change a table set.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PART = "__part"
_NONE = "__HIVE_DEFAULT_PARTITION__"
_ENTRY = "name string, part string, folder string, layout string"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, in order; none if it doesn't exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def manifest(spark: SparkSession, base: str) -> dict[tuple[str, str | None], tuple[str | None, str]]:
    """(table, partition) to (folder, schema) of the current state.

    Each table also has an entry without a folder, which keeps its schema while it is empty.
    """
    for run in reversed(_folders(spark, f"{base}/_manifests")):
        if "_SUCCESS" in _folders(spark, f"{base}/_manifests/{run}"):
            rows = spark.read.schema(_ENTRY).json(f"{base}/_manifests/{run}").collect()
            return {(r["name"], r["part"]): (r["folder"], r["layout"]) for r in rows}
    return {}


def replace_partitions(base: str, tables: dict[str, DataFrame], by: str, parts: list[str | None] | None = None) -> None:
    """Store the rows of ``tables`` in place of the partitions they belong to.

    ``by`` names the column, of strings, that tells a row's partition. With ``parts``, exactly
    those partitions are replaced; one without new rows ends up empty.
    """
    spark = next(iter(tables.values())).sparkSession
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    current = manifest(spark, base)
    for name, df in tables.items():
        folder = f"{base}/data/{run}/{name}"
        # Rebalancing gives a partition as many files as its size asks for, not one from every task.
        df.withColumn(_PART, F.col(by)).hint("rebalance", _PART).write.partitionBy(_PART).parquet(folder)
        written = {None if label == _NONE else label: f"{folder}/{_PART}={label}"
                   for label in (f.partition("=")[2] for f in _folders(spark, folder)) if label}
        gone = set(written) if parts is None else set(parts)
        if not set(written) <= gone:
            raise ValueError(f"{name} has rows of other partitions than {sorted(map(str, gone))}")
        current = {k: v for k, v in current.items() if k[0] != name or k[1] not in gone}
        current |= {(name, label): (place, df.schema.json()) for label, place in written.items()}
        current.setdefault((name, ""), (None, df.schema.json()))
    entries = [(name, part, folder, layout) for (name, part), (folder, layout) in current.items()]
    spark.createDataFrame(entries, _ENTRY).coalesce(1).write.json(f"{base}/_manifests/{run}")


def read_partitions(spark: SparkSession, base: str, name: str, parts: list[str | None] | None = None) -> DataFrame:
    """The rows of a table, or only those of some partitions."""
    found = {part: entry for (table, part), entry in manifest(spark, base).items() if table == name}
    if not found:
        raise FileNotFoundError(f"no table {name} under {base}")
    schema = StructType.fromJson(json.loads(found[""][1]))
    folders = [folder for part, (folder, _) in found.items() if folder and (parts is None or part in parts)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
