"""Season collection: saved schedule, summary and boxscore responses to team game rows.

Strict collection validates first and writes nothing when a needed response's
final attempt failed; lenient collection uses each key's current usable
response and skips the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.functions.json import parse_object
from rinkcast.operators import ingest as I
from rinkcast.schemas import SEASON_END, SEASON_START, SUMMARY_FIELDS
from rinkcast.sources.responses import (
    BadResponse,
    current_fields,
    current_of,
    crawled,
    last_attempts,
    read_responses,
    strict_pages,
)
from rinkcast.session import stash
from rinkcast.sources.partitions import read_partitions, replace_partitions
from rinkcast.sources.store import commit_tables

TOTALS = ["hits", "blocked_shots", "giveaways", "takeaways", "pims", "powerPlayGoals"]
TEAM_GAME_COLUMNS = ["game_id", "game_date", *[c for _, c, _ in SUMMARY_FIELDS], *TOTALS]


def season_pages(spark: SparkSession, base: str, start=SEASON_START, end=SEASON_END, crawls=("",)) -> DataFrame:
    """Current schedule pages whose request date is in the collection range."""
    return I.pages_between(current_of(spark, base, "schedule_responses", crawls), start, end)


def schedule(spark: SparkSession, base: str, start=SEASON_START, end=SEASON_END, crawls=("",)) -> DataFrame:
    return I.flatten_schedule(season_pages(spark, base, start, end, crawls))


def summaries(spark: SparkSession, base: str, crawls=("",)) -> DataFrame:
    """Team entries of each game's current summary."""
    return current_fields(crawled(spark, base, "summary_responses", crawls), {"entries": I.summary_entries(F.col("parsed"))})


def boxscores(spark: SparkSession, base: str, crawls=("",)) -> DataFrame:
    """Side totals of each game's current boxscore."""
    return current_fields(crawled(spark, base, "boxscore_responses", crawls), {"sides": I.boxscore_sides(F.col("parsed"))})


def player_lines(spark: SparkSession, base: str, start=SEASON_START, end=SEASON_END, crawls=("",)) -> DataFrame:
    """One row per player and completed regular-season game."""
    games = I.flatten_schedule_detail(season_pages(spark, base, start, end, crawls))
    boxes = crawled(spark, base, "boxscore_responses", crawls)
    return I.flatten_player_lines(games, current_fields(boxes, {"lines": I.player_lines(F.col("parsed"))}))


def merge_team_game(team: DataFrame, totals: DataFrame) -> DataFrame:
    """Team summary rows with the six boxscore totals; unmatched rows get NULLs, not zeros."""
    joined = team.join(totals, ["game_id", "team_id"], "left")
    return joined.select(*TEAM_GAME_COLUMNS)


def ordered(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def collect_lenient(spark: SparkSession, base: str, store: bool = False,
                    start=SEASON_START, end=SEASON_END, crawls=("",)) -> dict[str, DataFrame]:
    """The four collection tables from current usable responses, skipping the rest.

    With ``store``, each step is written once to the shared checkpoint folder
    and read back, so writing all four tables parses every body only once.
    """
    def keep(df: DataFrame, label: str) -> DataFrame:
        return stash(df, label) if store else df

    sched = keep(schedule(spark, base, start, end, crawls), "schedule")
    team = keep(I.team_summaries(sched, summaries(spark, base, crawls)), "team_gamelog")
    totals = keep(I.boxscore_team_totals(sched, boxscores(spark, base, crawls)), "team_from_players")
    return {"schedule": sched, "team_gamelog": team, "team_from_players": totals,
            "team_game": merge_team_game(team, totals)}


def strict_schedule(spark: SparkSession, base: str, last: dict[str, DataFrame], start: str, end: str, crawls=("",)) -> DataFrame:
    """The schedule of a range of dates. Fails unless every page, and the summary and
    boxscore of every game, have a usable final attempt. ``last`` holds those attempts by table."""
    day = F.try_to_date(F.col("request_key"), "yyyy-MM-dd")
    in_range = F.coalesce(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")), F.lit(False))
    games = stash(I.flatten_schedule(strict_pages(spark, base, "schedule_responses", in_range, crawls)), "schedule")
    for table, attempts in last.items():
        checked = games.select("game_id").join(attempts, games["game_id"] == attempts["request_key"], "left")
        bad = checked.filter(F.col("ok").isNull() | ~F.col("ok")).select("game_id", "status").limit(5).collect()
        if bad:
            raise BadResponse(f"{table}: missing or failed final attempt for games {bad}")
    return games


def final_attempts(spark: SparkSession, base: str, crawls=("",)) -> dict[str, DataFrame]:
    """The last attempt at each game's summary and boxscore."""
    return {t: stash(last_attempts(crawled(spark, base, t, crawls), ["request_key"]), "last_attempts")
            for t in ("summary_responses", "boxscore_responses")}


def collect_strict(spark: SparkSession, base: str, store: bool = False,
                   start=SEASON_START, end=SEASON_END) -> dict[str, DataFrame]:
    """As ``collect_lenient`` after strict validation (current = last attempt then)."""
    strict_schedule(spark, base, final_attempts(spark, base), start, end)
    return collect_lenient(spark, base, store, start, end)


def collect_seasons(spark: SparkSession, base: str, seasons: list[tuple[str, str, str]], output: str, crawls=("",)) -> DataFrame:
    """Strictly collect several seasons, and store them in place of earlier versions.

    ``seasons`` lists (season, first date, last date), such as ("20252026", "2025-10-01",
    "2026-04-30"); the dates bound the requested schedule pages. A season's rows depend on
    its own dates only. The four tables are stored under ``output`` by season label
    (2025_26). All listed seasons are replaced together, or none if any check fails;
    others stay as they are. Returns the team game rows of the listed seasons.
    """
    labels = [f"{season[:4]}_{season[-2:]}" for season, _, _ in seasons]
    if len(set(labels)) < len(labels):
        raise ValueError(f"a season is listed twice: {labels}")
    last = final_attempts(spark, base, crawls)
    games = None
    for label, (_, start, end) in zip(labels, seasons):
        found = strict_schedule(spark, base, last, start, end, crawls).select(F.lit(label).alias("season"), "*")
        games = found if games is None else games.unionByName(found)
    # Bodies are unpacked once for all seasons. A game on the pages of two seasons belongs to both.
    ids = games.select("game_id", "game_date").dropDuplicates(["game_id"])
    team = stash(I.team_summaries(ids, summaries(spark, base, crawls)), "team_gamelog").drop("game_date")
    totals = stash(I.boxscore_team_totals(ids, boxscores(spark, base, crawls)), "team_from_players")
    team = games.select("season", "game_id", "game_date").join(team, "game_id")
    tables = {"schedule": games, "team_gamelog": team, "team_from_players": games.select("season", "game_id").join(totals, "game_id"),
              "team_game": team.join(totals, ["game_id", "team_id"], "left").select("season", *TEAM_GAME_COLUMNS)}
    replace_partitions(output, tables, "season", labels)
    return read_partitions(spark, output, "team_game", labels)


def collect_season(spark: SparkSession, base: str, output: str | None = None,
                   strict: bool = True, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Collect the games on schedule pages requested for ``start`` to ``end``, both included.

    With ``output``, write the four tables as one committed set.
    """
    store = output is not None
    collect = collect_strict if strict else collect_lenient
    tables = collect(spark, base, store, start, end)
    if output:
        commit_tables(output, tables)
    return ordered(tables["team_game"], "game_id", "team_id")


def team_summaries_notebook(spark: SparkSession, base: str) -> DataFrame:
    """Every completed listing's latest status-200 summary, flattened; no dedupe, no dates.

    Fails when the chosen body is not a JSON object.
    """
    detail = I.flatten_schedule_detail(season_pages(spark, base)).select("game_id")
    attempts = read_responses(spark, base, "summary_responses").filter(F.col("status") == 200)
    latest = attempts.withColumn("parsed", parse_object(F.col("body"))).select(
        "request_key", "fetched_at", "response_id", F.col("parsed").isNull().alias("bad"),
        I.summary_entries(F.col("parsed"), dedupe=False).alias("entries"))
    latest = latest.groupBy("request_key").agg(
        F.max_by(F.struct("bad", "entries"), F.struct("fetched_at", "response_id")).alias("c")).select("request_key", "c.*")
    chosen = stash(detail.join(latest, detail["game_id"] == latest["request_key"]), "summaries")
    bad = chosen.filter("bad").select("game_id").limit(5).collect()
    if bad:
        raise BadResponse(f"summary body is not a JSON object for games {bad}")
    rows = chosen.select("game_id", F.lit(None).cast("date").alias("game_date"), F.inline("entries"))
    return ordered(rows, "game_id", "team_id")


def missing_game_responses(spark: SparkSession, base: str) -> DataFrame:
    """Listed games (any type or state) whose summary or boxscore has no usable attempt."""
    listed = I.schedule_listings(season_pages(spark, base))
    typed = listed.select(*I.LISTING_ORDER, *[v.alias(k) for k, v in I.listing_columns(F.col("game")).items()])
    games = I.first_listing(typed.filter(F.col("game_id").isNotNull()), ["game_type", "game_state"])
    out = None
    for endpoint, table in (("summary", "summary_responses"), ("boxscore", "boxscore_responses")):
        attempts = read_responses(spark, base, table)
        last = last_attempts(attempts, ["request_key"]).select("request_key", "attempts", F.col("status").alias("last_status"))
        joined = games.join(last, games["game_id"] == last["request_key"], "left")
        current = current_fields(attempts, {}).select(F.col("request_key").alias("__k"))
        missing = joined.join(current, joined["game_id"] == current["__k"], "left_anti")
        part = missing.select("game_id", "game_type", "game_state", F.lit(endpoint).alias("endpoint"),
                              F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                              F.col("last_status").cast("int").alias("last_status"))
        out = part if out is None else out.unionByName(part)
    return out


def schedule_listing_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Game ids listed with two or more different versions, and the listing kept."""
    listed = I.schedule_listings(season_pages(spark, base))
    cols = I.listing_columns(F.col("game"))
    typed = listed.select(*I.LISTING_ORDER, *[v.alias(k) for k, v in cols.items()]) \
        .filter(F.col("game_id").isNotNull())
    version = F.struct("game_type", "game_state", "game_date_text", "home_team_id", "home_team",
                       "home_score", "away_team_id", "away_team", "away_score")
    stats = typed.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(version).alias("versions"),
        F.min_by(F.struct("request_key", "home_score", "away_score"),
                 F.struct(*I.LISTING_ORDER)).alias("__k"))
    return stats.filter(F.col("versions") >= 2).select(
        "game_id", "listings", "versions", F.col("__k.request_key").alias("kept_request_key"),
        F.col("__k.home_score").alias("kept_home_score"), F.col("__k.away_score").alias("kept_away_score"))


def response_status_counts(spark: SparkSession, base: str, tables) -> DataFrame:
    """Attempts, distinct keys and unparsable bodies per response table and status."""
    out = None
    for t in tables:
        df = read_responses(spark, base, t)
        part = df.groupBy("source", "status").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct(F.struct("league_code", "request_key")).alias("request_keys"),
            F.sum(F.when(parse_object(F.col("body")).isNull(), 1).otherwise(0)).cast("bigint")
            .alias("bad_bodies"))
        out = part if out is None else out.unionByName(part)
    return out
