"""Saved API responses: one row per HTTP attempt, JSON text in ``body``.

An attempt is usable when its status is 200 and its body parses as a JSON
object. A request key's current response is its usable attempt with the latest
``fetched_at`` (then the larger ``response_id``).

Bodies are by far the widest column, so choosing comes first and looks at narrow
columns only: whether a body parses is settled where it is read, and one small row
per key crosses the shuffle. A second read then fetches the bodies of the chosen
attempts. Jobs that need a few fields of each body take them at the first read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.functions.json import parse_object
from rinkcast.session import stash
from rinkcast.sources.tables import read_table

KEY = ["league_code", "request_key"]


def read_responses(spark: SparkSession, base: str, *tables: str) -> DataFrame:
    """Attempts of response tables, with ``source`` (the table's name) and a ``league_code`` column."""
    found = None
    for table in tables:
        df = read_table(spark, base, table)
        if "league_code" not in df.columns:
            df = df.withColumn("league_code", F.lit(None).cast("string"))
        df = df.select(F.lit(table).alias("source"), "response_id", "request_key", "league_code",
                       F.col("status").cast("int").alias("status"), "fetched_at", "body")
        found = df if found is None else found.unionByName(df)
    return found


def crawled(spark: SparkSession, base: str, table: str, crawls=("",)) -> DataFrame:
    """Attempts of ``table`` from several crawls, each stored under a prefix of the table's name."""
    return read_responses(spark, base, *[crawl + table for crawl in crawls])


def usable(status: Column | None = None, body: Column | None = None) -> Column:
    """Status 200 and a body that parses as a JSON object."""
    status = F.col("status") if status is None else status
    body = F.col("body") if body is None else body
    return (status == 200) & parse_object(body).isNotNull()


def _latest(cond: Column, payload: list[str]) -> Column:
    return F.max_by(F.struct(*payload), F.when(cond, F.struct("fetched_at", "response_id")))


def _chosen(attempts: DataFrame, keys, cond: Column, fields: dict[str, Column]) -> DataFrame:
    """Per key, id and time of the latest attempt that meets ``cond``, its ``fields`` and the number of attempts.

    ``fields`` can refer to ``parsed``: the body as a VARIANT, NULL if it isn't usable.
    """
    parsed = attempts.withColumn("parsed", F.when(F.col("status") == 200, parse_object(F.col("body"))))
    narrow = parsed.select(*keys, "response_id", "fetched_at", "status", F.col("parsed").isNotNull().alias("ok"),
                           *[value.alias(name) for name, value in fields.items()])
    best = narrow.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"),
                                     _latest(cond, ["response_id", "fetched_at", "status", "ok", *fields]).alias("c"))
    return best.filter(F.col("c").isNotNull()).select(*keys, "c.*", "attempts")


def current_fields(attempts: DataFrame, fields: dict[str, Column], keys=("request_key",)) -> DataFrame:
    """One row per key with a usable attempt, with ``fields`` made from the ``parsed`` body of its current response."""
    return _chosen(attempts, keys, F.col("ok"), fields).select(*keys, *fields)


def last_attempts(attempts: DataFrame, keys=KEY) -> DataFrame:
    """One row per key from its latest attempt, usable or not, with ``status``, ``ok`` and ``attempts``."""
    return _chosen(attempts, keys, F.lit(True), {"source": F.col("source")})


def with_bodies(chosen: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add the bodies of chosen attempts, by a second read of the table.

    The chosen ids are stored first. So Spark knows their size, and sends them to the
    bodies as long as they fit its broadcast limit; beyond it, bodies of failed
    attempts still stay out of the join.
    """
    bodies = attempts.filter(F.col("status") == 200).select("source", "response_id", "body")
    return bodies.join(stash(chosen, "chosen"), ["source", "response_id"])


def current_responses(attempts: DataFrame, keys=("source", *KEY)) -> DataFrame:
    """One row per key with a usable attempt: that key's current response.

    Adds ``attempts``, the number of attempts of the key, usable or not.
    """
    source = {} if "source" in keys else {"source": F.col("source")}
    return with_bodies(_chosen(attempts, keys, F.col("ok"), source), attempts).select(
        *keys, "response_id", "fetched_at", "body", "attempts")


def current_of(spark: SparkSession, base: str, table: str, crawls=("",)) -> DataFrame:
    """Current responses of one table, or of its crawls together."""
    return current_responses(crawled(spark, base, table, crawls), KEY)


class BadResponse(RuntimeError):
    """A needed response's final attempt failed or did not parse."""


def strict_pages(spark: SparkSession, base: str, table: str = "schedule_responses",
                 in_range: Column | None = None, crawls=("",)) -> DataFrame:
    """Current pages per key, failing when any key's last attempt is unusable."""
    attempts = crawled(spark, base, table, crawls)
    last = last_attempts(attempts)
    if in_range is not None:
        last = last.filter(in_range)
    last = stash(last, "last_attempts")
    bad = last.filter(~F.col("ok")).select("league_code", "request_key", "status").limit(5).collect()
    if bad:
        raise BadResponse(f"{table}: final attempt failed or is not a JSON object for {bad}")
    return with_bodies(last, attempts).select("league_code", "request_key", "response_id", "fetched_at", "body", "attempts")
