"""Column lists, presets and table schemas shared by every stage."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve team statistics averaged over prior games, in output order.
ROLLING_STATS = [
    "goals_for", "goals_against", "shots_for", "shots_against",
    "faceoff_win_pct", "power_play_pct", "penalty_kill_pct", "hits",
    "blocked_shots", "giveaways", "takeaways", "pims",
]

# Rolling window sizes, in games.
WINDOWS = (5, 10)

# Per-side base columns carried into a matchup row, in output order.
BASE_STATS = [
    "team_id", "team_name", "goals_for", "goals_against", "shots_for",
    "shots_against", "faceoff_win_pct", "power_play_pct", "penalty_kill_pct",
    "wins", "losses", "points", "point_pct", "team_shutouts",
]

# Team summary JSON field -> column name and type, in output order.
SUMMARY_FIELDS = [
    ("teamId", "team_id", "bigint"),
    ("teamFullName", "team_name", "string"),
    ("goalsFor", "goals_for", "bigint"),
    ("goalsAgainst", "goals_against", "bigint"),
    ("shotsForPerGame", "shots_for", "double"),
    ("shotsAgainstPerGame", "shots_against", "double"),
    ("faceoffWinPct", "faceoff_win_pct", "double"),
    ("powerPlayPct", "power_play_pct", "double"),
    ("penaltyKillPct", "penalty_kill_pct", "double"),
    ("wins", "wins", "bigint"),
    ("losses", "losses", "bigint"),
    ("points", "points", "bigint"),
    ("pointPct", "point_pct", "double"),
    ("teamShutouts", "team_shutouts", "bigint"),
]

# Boxscore player field -> team total column, summed over a side's players.
BOXSCORE_TOTALS = [
    ("hits", "hits"),
    ("blockedShots", "blocked_shots"),
    ("giveaways", "giveaways"),
    ("takeaways", "takeaways"),
    ("pim", "pims"),
    ("powerPlayGoals", "powerPlayGoals"),
]

# Side keys in a boxscore and the position groups listed per side.
SIDES = [("homeTeam", "home"), ("awayTeam", "away")]
POSITION_GROUPS = ["forwards", "defense", "goalies"]

# The archived team game log, as stored.
TEAM_GAME_LOG_SCHEMA = StructType([
    StructField("game_id", StringType()),
    StructField("game_date", DateType()),
    StructField("team_id", LongType()),
    StructField("team_name", StringType()),
    StructField("goals_for", LongType()),
    StructField("goals_against", LongType()),
    StructField("shots_for", DoubleType()),
    StructField("shots_against", DoubleType()),
    StructField("faceoff_win_pct", DoubleType()),
    StructField("power_play_pct", DoubleType()),
    StructField("penalty_kill_pct", DoubleType()),
    StructField("wins", LongType()),
    StructField("losses", LongType()),
    StructField("points", LongType()),
    StructField("point_pct", DoubleType()),
    StructField("team_shutouts", LongType()),
    StructField("hits", DoubleType()),
    StructField("blocked_shots", DoubleType()),
    StructField("giveaways", DoubleType()),
    StructField("takeaways", DoubleType()),
    StructField("pims", DoubleType()),
    StructField("powerPlayGoals", DoubleType()),
    StructField("loaded_at", TimestampType()),
])

TEAM_GAME_LOG_COLUMNS = [f.name for f in TEAM_GAME_LOG_SCHEMA.fields]

# Saved API responses: one row per HTTP attempt.
RESPONSE_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("request_key", StringType()),
    StructField("league_code", StringType()),
    StructField("status", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

RESPONSE_TABLES = [
    "schedule_responses", "summary_responses",
    "boxscore_responses", "standings_responses",
]

# Collection window of the current season, inclusive.
SEASON_START = "2025-10-01"
SEASON_END = "2026-04-30"

# The season in progress: its responses lie in tables with this prefix. Collection window, inclusive.
LIVE_CRAWL = "live_"
LIVE_START = "2026-10-01"
LIVE_END = "2027-04-30"

# Feature presets: name -> (prefixes, suffixes); a column is chosen when it
# starts with one prefix and, if suffixes are given, ends with one suffix.
FEATURE_PRESETS = {
    "script": (("home_rolling_", "away_rolling_", "matchup_"), ()),
    "notebook": (("home_rolling_", "away_rolling_"), ("_avg5", "_avg10")),
}

# Minimum complete games required to train, per preset (0 = no minimum).
MIN_TRAIN_ROWS = {"script": 30, "notebook": 0}

# Whether a preset weights rows to balance the two classes.
BALANCED = {"script": True, "notebook": False}


def avg_name(stat: str, n: int) -> str:
    """Export name of a rolling mean, e.g. ``goals_for_avg5``."""
    return f"{stat}_avg{n}"


def rolling_name(stat: str, n: int) -> str:
    """Full-table name of a rolling mean, e.g. ``goals_for_rolling_5``."""
    return f"{stat}_rolling_{n}"


def avg_columns(stats=ROLLING_STATS, windows=WINDOWS) -> list[str]:
    """All ``<stat>_avgN`` names: every statistic for the first window, then the next."""
    return [avg_name(s, n) for n in windows for s in stats]


def rolling_columns(stats=ROLLING_STATS, windows=WINDOWS) -> list[str]:
    return [rolling_name(s, n) for n in windows for s in stats]
