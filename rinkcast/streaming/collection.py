"""Streaming collection: schedule pages and team game rows kept current as attempts arrive.

The response tables are read as file streams. A streaming aggregate keeps, per
request key, the latest usable attempt in Spark's state store (fault tolerant
through the query checkpoint); each micro-batch therefore carries only the
keys whose current response changed. ``foreachBatch`` merges those into the
stored current responses and rebuilds the rows of the affected games.

Each batch writes a new version of the stored tables, so a run takes all files that
have arrived as one batch unless told otherwise. Summaries and boxscores are unpacked as
they arrive: the state and the stored tables hold their few fields, not the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.functions.json import parse_object
from rinkcast.operators import ingest as I
from rinkcast.plans.collect import TEAM_GAME_COLUMNS, merge_team_game
from rinkcast.schemas import SEASON_END, SEASON_START
from rinkcast.session import stash
from rinkcast.streaming.stores import already_applied, file_stream, has_version, read_version, write_version

KEY = ["source", "league_code", "request_key"]
CURRENT = ["response_id", "fetched_at", "body", "entries", "sides"]


def response_stream(spark: SparkSession, folders: dict, files_per_batch: int | None = None) -> DataFrame:
    """Attempts of several response tables as one stream with a ``source`` column.

    ``folders`` maps a source name to (folder, schema) of its arriving files. With
    ``files_per_batch``, a batch takes that many files of each at most.
    """
    out = None
    for source, (folder, schema) in folders.items():
        df = file_stream(spark, folder, schema, files_per_batch)
        if "league_code" not in df.columns:
            df = df.withColumn("league_code", F.lit(None).cast("string"))
        df = df.select(F.lit(source).alias("source"), "league_code", "request_key", "response_id",
                       F.col("status").cast("int").alias("status"), "fetched_at", "body")
        out = df if out is None else out.unionByName(df)
    return out


def current_updates(attempts: DataFrame) -> DataFrame:
    """Streaming aggregate: each key's latest usable attempt (changed keys per batch)."""
    parsed = attempts.withColumn("parsed", F.when(F.col("status") == 200, parse_object(F.col("body"))))
    of = lambda source, value: F.when(F.col("source") == source, value)
    ok = parsed.filter(F.col("parsed").isNotNull()).select(
        *KEY, "response_id", "fetched_at", of("schedule_responses", F.col("body")).alias("body"),
        of("summary_responses", I.summary_entries(F.col("parsed"))).alias("entries"),
        of("boxscore_responses", I.boxscore_sides(F.col("parsed"))).alias("sides"))
    best = ok.groupBy(*KEY).agg(
        F.max_by(F.struct(*CURRENT), F.struct("fetched_at", "response_id")).alias("__c"))
    return best.select(*KEY, *[F.col(f"__c.{c}").alias(c) for c in CURRENT])


def merge_current(stored: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Stored current responses with changed keys replaced (a later attempt wins)."""
    if stored is None:
        return changed
    both = stored.unionByName(changed)
    best = both.groupBy(*KEY).agg(
        F.max_by(F.struct(*CURRENT), F.struct("fetched_at", "response_id")).alias("__c"))
    return best.select(*KEY, *[F.col(f"__c.{c}").alias(c) for c in CURRENT])


def _of(current: DataFrame, source: str) -> DataFrame:
    return current.filter(F.col("source") == source)


def schedule_from(current: DataFrame) -> DataFrame:
    pages = I.pages_between(_of(current, "schedule_responses"), SEASON_START, SEASON_END)
    return I.flatten_schedule(pages)


class ScheduleSink:
    """Applies changed schedule pages: new current pages, then the schedule rebuilt.

    Schedule pages are few (one per league and week), so the schedule is rebuilt
    from all current pages; first-listing-wins is judged over every current page.
    """

    def __init__(self, state: str):
        self.state = state

    def __call__(self, changed: DataFrame, epoch: int) -> None:
        spark = changed.sparkSession
        if already_applied(spark, self.state, epoch):
            return
        stored = read_version(spark, self.state, "current") if has_version(spark, self.state) else None
        current = stash(merge_current(stored, changed), "current")
        write_version(self.state, epoch, {"current": current, "schedule": schedule_from(current)})


class TeamGameSink:
    """Applies changed responses: rebuilds team game rows of the affected games only."""

    def __init__(self, state: str):
        self.state = state

    def __call__(self, changed: DataFrame, epoch: int) -> None:
        spark = changed.sparkSession
        if already_applied(spark, self.state, epoch):
            return
        first = not has_version(spark, self.state)
        # Each of these has several readers below, and is computed once.
        changed = stash(changed, "changed")
        stored = None if first else read_version(spark, self.state, "current")
        current = changed if first else stash(merge_current(stored, changed), "current")
        schedule = stash(schedule_from(current), "schedule")
        if first:
            rows = self._rows(schedule, current)
        else:
            old_schedule = read_version(spark, self.state, "schedule")
            old_rows = read_version(spark, self.state, "team_game")
            affected = self._affected(changed, schedule, old_schedule)
            sched = schedule.join(affected, "game_id", "left_semi")
            rows = old_rows.join(affected, "game_id", "left_anti").unionByName(self._rows(sched, current))
        write_version(self.state, epoch, {"current": current, "schedule": schedule, "team_game": rows})

    @staticmethod
    def _rows(schedule: DataFrame, current: DataFrame) -> DataFrame:
        team = I.team_summaries(schedule, _of(current, "summary_responses").select("request_key", "entries"))
        totals = I.boxscore_team_totals(schedule, _of(current, "boxscore_responses").select("request_key", "sides"))
        return merge_team_game(team, totals).select(*TEAM_GAME_COLUMNS)

    @staticmethod
    def _affected(changed: DataFrame, schedule: DataFrame, old_schedule: DataFrame) -> DataFrame:
        """Games whose rows may differ: changed summaries or boxscores, and schedule changes."""
        by_response = changed.filter(F.col("source") != "schedule_responses").select(
            F.col("request_key").alias("game_id"))
        cols = schedule.columns
        moved = schedule.select(*cols).exceptAll(old_schedule.select(*cols)).select("game_id") \
            .unionByName(old_schedule.select(*cols).exceptAll(schedule.select(*cols)).select("game_id"))
        return by_response.unionByName(moved).distinct()


def run(query: DataFrame, sink, checkpoint: str) -> None:
    """Process everything available now, checkpointing progress, then stop."""
    handle = (query.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    handle.awaitTermination()


def collect_stream(spark: SparkSession, folders: dict, state: str, checkpoint: str,
                   schedule_only: bool = False) -> None:
    """Run the collection stream over everything that has arrived, then stop."""
    sink = ScheduleSink(state) if schedule_only else TeamGameSink(state)
    run(current_updates(response_stream(spark, folders)), sink, checkpoint)


def stored_schedule(spark: SparkSession, state: str) -> DataFrame:
    return read_version(spark, state, "schedule")


def stored_team_game(spark: SparkSession, state: str) -> DataFrame:
    return read_version(spark, state, "team_game")
