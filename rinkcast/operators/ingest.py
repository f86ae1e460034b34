"""Nested responses to flat tables.

Bodies are parsed into VARIANT values: a node of the wrong JSON type then
contributes nothing without spoiling its valid siblings, and an absent key can
be told from an explicit null. Arrival order (page key, league, day position,
game position) is carried explicitly wherever a first-listing rule applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.columns import season_label
from rinkcast.functions.json import (
    absent_default,
    array_at,
    as_date,
    field,
    is_object,
    parse_object,
)
from rinkcast.schemas import BOXSCORE_TOTALS, POSITION_GROUPS, SIDES, SUMMARY_FIELDS

LISTING_ORDER = ["request_key", "league_code", "day_pos", "game_pos"]


def pages_between(pages: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Pages whose request key, read as a date, lies in [start, end]; invalid keys dropped."""
    day = F.try_to_date(F.col("request_key"), "yyyy-MM-dd")
    cond = day.isNotNull()
    if start:
        cond = cond & (day >= F.lit(start).cast("date"))
    if end:
        cond = cond & (day <= F.lit(end).cast("date"))
    return pages.filter(cond)


def schedule_days(pages: DataFrame) -> DataFrame:
    """One row per JSON object in each page's ``gameWeek``, with its position."""
    parsed = pages.withColumn("__v", parse_object(F.col("body")))
    days = parsed.select("*", F.posexplode(array_at(F.col("__v"), "$.gameWeek")).alias("day_pos", "day"))
    return days.filter(is_object(F.col("day"))).drop("__v")


def schedule_listings(pages: DataFrame) -> DataFrame:
    """One row per JSON object in the ``games`` list of each day object."""
    days = schedule_days(pages)
    games = days.select("*", F.posexplode(array_at(F.col("day"), "$.games")).alias("game_pos", "game"))
    return games.filter(is_object(F.col("game")))


def listing_columns(g: Column) -> dict[str, Column]:
    """Typed fields of one listed game."""
    return {
        "game_id": field(g, "$.id", "bigint").cast("string"),
        "game_type": field(g, "$.gameType", "int"),
        "game_state": field(g, "$.gameState", "string"),
        "game_date_text": field(g, "$.gameDate", "string"),
        "home_team_id": field(g, "$.homeTeam.id", "bigint"),
        "away_team_id": field(g, "$.awayTeam.id", "bigint"),
        "home_team": field(g, "$.homeTeam.abbrev", "string"),
        "away_team": field(g, "$.awayTeam.abbrev", "string"),
        "home_score": field(g, "$.homeTeam.score", "bigint"),
        "away_score": field(g, "$.awayTeam.score", "bigint"),
    }


def completed_regular(listings: DataFrame) -> DataFrame:
    """Games of type exactly 2 in state exactly OFF; a missing value fails the test."""
    return listings.filter((F.col("game_type") == 2) & (F.col("game_state") == "OFF"))


def first_listing(listings: DataFrame, payload, key: str = "game_id") -> DataFrame:
    """Per ``key``, the ``payload`` columns of its first listing in arrival order.

    An aggregate (min by arrival order) rather than a window: map-side partial
    aggregation keeps only one candidate per key before the shuffle.
    """
    order = F.struct(*LISTING_ORDER)
    first = listings.groupBy(key).agg(
        F.min_by(F.struct(*payload), order).alias("__first"))
    return first.select(key, *[F.col(f"__first.{c}").alias(c) for c in payload])


def flatten_schedule(pages: DataFrame) -> DataFrame:
    """One row per completed regular-season game id, from its first listing."""
    listed = schedule_listings(pages)
    typed = listed.select(*LISTING_ORDER, *[v.alias(k) for k, v in listing_columns(F.col("game")).items()])
    done = completed_regular(typed).filter(F.col("game_id").isNotNull())
    payload = ["game_date_text", "home_team_id", "away_team_id", "home_team", "away_team",
               "home_score", "away_score"]
    first = first_listing(done, payload)
    return first.select(
        "game_id", as_date(F.col("game_date_text")).alias("game_date"),
        "home_team_id", "away_team_id", "home_team", "away_team", "home_score", "away_score")


def upcoming_games(pages: DataFrame) -> DataFrame:
    """One row per regular-season game still to be played, from its first such listing.

    A game that any page lists as finished isn't upcoming, nor is a postponed one.
    """
    listed = schedule_listings(pages)
    typed = listed.select(*LISTING_ORDER, *[v.alias(k) for k, v in listing_columns(F.col("game")).items()])
    payload = ["game_date_text", "home_team_id", "away_team_id"]
    ahead = (F.col("game_type") == 2) & (F.col("game_state") == "FUT")
    games = typed.filter(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.coalesce(F.bool_or(F.col("game_state") == "OFF"), F.lit(False)).alias("finished"),
        F.min_by(F.struct(*payload), F.when(ahead, F.struct(*LISTING_ORDER))).alias("g"))
    return games.filter(~F.col("finished") & F.col("g").isNotNull()).select(
        "game_id", as_date(F.col("g.game_date_text")).alias("game_date"), "g.home_team_id", "g.away_team_id")


def flatten_schedule_detail(pages: DataFrame) -> DataFrame:
    """Every completed regular-season listing, with type, state and venue; repeats kept."""
    listed = schedule_listings(pages)
    g = F.col("game")
    typed = listed.select(
        field(g, "$.id", "bigint").cast("string").alias("game_id"),
        absent_default(g, "$.gameDate", "string", "Unknown").alias("date"),
        field(g, "$.gameType", "int").alias("game_type_code"),
        field(g, "$.homeTeam.abbrev", "string").alias("home_team"),
        field(g, "$.awayTeam.abbrev", "string").alias("away_team"),
        field(g, "$.homeTeam.score", "bigint").alias("home_score"),
        field(g, "$.awayTeam.score", "bigint").alias("away_score"),
        field(g, "$.gameState", "string").alias("game_state"),
        F.coalesce(field(g, "$.venue.default", "string"), F.lit("")).alias("venue"))
    kept = typed.filter((F.col("game_type_code") == 2) & (F.col("game_state") == "OFF"))
    return kept.select("game_id", "date", F.lit("regular").alias("game_type"), "home_team", "away_team",
                       "home_score", "away_score", "game_state", "venue")


def flatten_all_games(pages: DataFrame) -> DataFrame:
    """Every listed game object, any type or state, dated by its parent day."""
    listed = schedule_listings(pages)
    g = F.col("game")
    return listed.select(
        field(g, "$.id", "bigint").cast("string").alias("game_id"),
        as_date(field(F.col("day"), "$.date", "string")).alias("game_date"),
        field(g, "$.homeTeam.id", "bigint").alias("home_team_id"),
        field(g, "$.awayTeam.id", "bigint").alias("away_team_id"),
        field(g, "$.homeTeam.abbrev", "string").alias("home_team"),
        field(g, "$.awayTeam.abbrev", "string").alias("away_team"))


def page_listing_stats(pages: DataFrame) -> DataFrame:
    """Per page: listed_games (game objects in day objects) and last_day (greatest day date text)."""
    parsed = pages.withColumn("__v", parse_object(F.col("body")))
    days = parsed.select("league_code", "request_key", "response_id",
                         F.explode_outer(array_at(F.col("__v"), "$.gameWeek")).alias("day"))
    obj_day = F.col("day").isNotNull() & is_object(F.col("day"))
    games = F.filter(array_at(F.col("day"), "$.games"), lambda x: is_object(x))
    per_day = days.select(
        "league_code", "request_key", "response_id",
        F.when(obj_day, F.size(games)).otherwise(0).alias("n"),
        F.when(obj_day, field(F.col("day"), "$.date", "string")).alias("d"))
    return per_day.groupBy("league_code", "request_key", "response_id").agg(
        F.sum("n").cast("bigint").alias("listed_games"), F.max("d").alias("last_day"))


def latest_snapshots(standings: DataFrame) -> DataFrame:
    """Per league, the current standings snapshot with the greatest request key."""
    best = standings.groupBy("league_code").agg(
        F.max_by(F.struct("request_key", "body"), F.col("request_key")).alias("__s"))
    return best.select("league_code", "__s.request_key", "__s.body")


def flatten_standings_teams(standings: DataFrame) -> DataFrame:
    """Team abbreviations of each league's latest snapshot, in list order, repeats kept."""
    snaps = latest_snapshots(standings).withColumn("__v", parse_object(F.col("body")))
    entries = snaps.select("league_code", F.posexplode(array_at(F.col("__v"), "$.standings")).alias("pos", "e"))
    return entries.select(
        "league_code", (F.col("pos") + 1).cast("int").alias("list_position"),
        F.when(is_object(F.col("e")), field(F.col("e"), "$.teamAbbrev.default", "string"))
        .alias("team_abbrev"))


def summary_entries(parsed: Column, dedupe: bool = True) -> Column:
    """The JSON objects in ``data`` of a parsed summary, as an array of structs of the 14 team columns.

    With ``dedupe``, only a team's first entry stays; entries without a team id count as one team.
    """
    entries = F.transform(F.filter(array_at(parsed, "$.data"), is_object), lambda e: F.struct(
        *[field(e, f"$.{src}", typ).alias(col) for src, col, typ in SUMMARY_FIELDS]))
    if not dedupe:
        return entries

    def unseen(kept: Column, entry: Column) -> Column:
        known = F.exists(kept, lambda k: k["team_id"].eqNullSafe(entry["team_id"]))
        return F.when(known, kept).otherwise(F.concat(kept, F.array(entry)))
    return F.aggregate(entries, F.filter(entries, lambda e: F.lit(False)), unseen)


def team_summaries(schedule: DataFrame, summaries: DataFrame) -> DataFrame:
    """Team rows of scheduled games.

    ``summaries`` has one row per ``request_key`` with its ``entries``, see
    ``summary_entries``: bodies are unpacked where they are read and take no part in the join.
    """
    games = schedule.select("game_id", "game_date")
    wanted = games.join(summaries, games["game_id"] == summaries["request_key"])
    return wanted.select("game_id", "game_date", F.inline("entries"))


def _players(parsed: Column, key: str) -> Column:
    """Players of one side, in all position groups; missing lists are empty."""
    return F.concat(*[array_at(parsed, f"$.playerByGameStats.{key}.{group}") for group in POSITION_GROUPS])


def boxscore_sides(parsed: Column) -> Column:
    """Both sides of a parsed boxscore that have an id: team id and six player totals, absent or null counting 0."""
    sides = F.array(*[F.struct(field(parsed, f"$.{key}.id", "bigint").alias("team_id"), _players(parsed, key).alias("players"))
                      for key, _ in SIDES])

    def total(players: Column, source: str) -> Column:
        return F.aggregate(players, F.lit(0).cast("bigint"), lambda n, p: n + F.coalesce(field(p, f"$.{source}", "bigint"), F.lit(0)))
    return F.transform(F.filter(sides, lambda s: s["team_id"] != 0), lambda s: F.struct(
        s["team_id"].alias("team_id"), *[total(s["players"], src).alias(col) for src, col in BOXSCORE_TOTALS]))


def boxscore_team_totals(schedule: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Six player totals per (game, team) of scheduled games.

    ``boxscores`` has one row per ``request_key`` with its ``sides``, see ``boxscore_sides``.
    """
    games = schedule.select("game_id").distinct()
    sides = games.join(boxscores, games["game_id"] == boxscores["request_key"]).select("game_id", F.inline("sides"))
    return sides.groupBy("game_id", "team_id").agg(*[F.sum(col).alias(col) for _, col in BOXSCORE_TOTALS])


PLAYER_COUNTS = [("goals", "goals"), ("assists", "assists"), ("points", "points"), ("sog", "shots")]
PLAYER_EXTRA = [("hits", "hits"), ("blockedShots", "blocked_shots"), ("giveaways", "giveaways"),
                ("takeaways", "takeaways"), ("pim", "pims")]


def player_lines(parsed: Column) -> Column:
    """All players of a parsed boxscore, as an array of structs, tagged home or away.

    Absent counts are 0 and explicit nulls stay NULL; ``time_on_ice`` is the
    ``toi`` text, '0' when absent.
    """

    def side(key: str, tag: str) -> Column:
        def line(p: Column) -> Column:
            cols = [field(parsed, f"$.{key}.id", "bigint").alias("team_id"), F.lit(tag).alias("home_away"),
                    field(p, "$.position", "string").alias("player_position"),
                    field(p, "$.playerId", "bigint").alias("player_id"),
                    field(p, "$.name.default", "string").alias("player_name")]
            cols += [absent_default(p, f"$.{src}", "bigint", 0).alias(col) for src, col in PLAYER_COUNTS]
            cols.append(absent_default(p, "$.toi", "string", "0").alias("time_on_ice"))
            return F.struct(*cols, *[absent_default(p, f"$.{src}", "bigint", 0).alias(col) for src, col in PLAYER_EXTRA])
        return F.transform(F.filter(_players(parsed, key), is_object), line)
    return F.concat(*[side(key, tag) for key, tag in SIDES])


def flatten_player_lines(games: DataFrame, boxscores: DataFrame) -> DataFrame:
    """One row per player per game.

    ``boxscores`` has one row per ``request_key`` with its ``lines``, see ``player_lines``.
    """
    ids = games.select("game_id").filter(F.col("game_id").isNotNull()).distinct()
    wanted = ids.join(boxscores, ids["game_id"] == boxscores["request_key"])
    return wanted.select("game_id", F.inline("lines"))


def player_line_totals(lines: DataFrame) -> DataFrame:
    """Five player statistics summed per (game_id, team_id); an all-null group sums to 0."""
    keyed = lines.filter(F.col("game_id").isNotNull() & F.col("team_id").isNotNull())
    return keyed.groupBy("game_id", "team_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("hits", "blocked_shots", "giveaways", "takeaways", "pims")])


def player_season_totals(lines: DataFrame) -> DataFrame:
    """Every player's games, ice time and counts per season, whatever teams or names the lines show.

    A game counts if the player was on the ice. Ice time is minutes and seconds; any
    other text, and NULL counts, add nothing. Lines without a player are dropped.
    """
    clock = lambda part: F.regexp_extract("time_on_ice", "^([0-9]+):([0-9]+)$", part)
    seconds = F.when(clock(1) != "", clock(1).cast("bigint") * 60 + clock(2).cast("bigint")).otherwise(0)
    counts = [c for _, c in PLAYER_COUNTS + PLAYER_EXTRA]
    timed = lines.filter(F.col("player_id").isNotNull()).withColumns({"season": season_label(F.col("game_id")), "seconds": seconds})
    # By game first: a player's lines of one game meet, and distinct games are then a plain count.
    games = timed.groupBy("season", "player_id", "game_id").agg(
        F.max("player_name").alias("player_name"), F.max(F.col("seconds") > 0).cast("int").alias("played"),
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("seconds", *counts)])
    return games.groupBy("season", "player_id").agg(
        F.max("player_name").alias("player_name"), F.sum("played").alias("games"), F.sum("seconds").alias("seconds_on_ice"),
        *[F.sum(c).alias(c) for c in counts])
