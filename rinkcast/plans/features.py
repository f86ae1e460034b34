"""Feature jobs over a team game log: rolling form and matchup rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.columns import season_label
from rinkcast.operators.ordering import in_order
from rinkcast.operators.pairing import (
    assign_sides,
    attach_rolling,
    label_home_win,
    pair_rolled_rows,
)
from rinkcast.operators.rolling import prior_rolling_means, trailing_means
from rinkcast.schemas import (
    ROLLING_STATS,
    WINDOWS,
    avg_columns,
    avg_name,
    rolling_name,
)

IDENTITY = ["game_id", "game_date", "team_id", "team_name"]
GAME_ORDER = ("game_id", "loaded_at")


def rolling_full(log: DataFrame, order=GAME_ORDER) -> DataFrame:
    """Every log row with all its columns plus ``<stat>_rolling_N`` prior means."""
    return prior_rolling_means(log, ROLLING_STATS, WINDOWS, "team_id", order, name=rolling_name)


def rolling_export(full: DataFrame) -> DataFrame:
    """The 28-column export: identity columns and ``_avgN`` names."""
    renames = [F.col(rolling_name(s, n)).alias(avg_name(s, n))
               for n in WINDOWS for s in ROLLING_STATS]
    return full.select(*IDENTITY, *renames)


def build_rolling_features(log: DataFrame) -> DataFrame:
    """Prior 5- and 10-game means per team, ordered by game id then load time."""
    return prior_rolling_means(log, ROLLING_STATS, WINDOWS, "team_id", GAME_ORDER, columns=IDENTITY)


def by_game_and_team(rows: DataFrame) -> DataFrame:
    """The rows of a log, or of its full rolling table, ordered by game then team."""
    return in_order(rows, "game_id", "team_id")


def prior_rolling_means_by_date(log: DataFrame) -> DataFrame:
    """As ``build_rolling_features`` but ordered by game date, undated rows last."""
    return prior_rolling_means(log, ROLLING_STATS, WINDOWS, "team_id",
                               ("game_date", "game_id", "loaded_at"), columns=IDENTITY)


def rolling_form_by_season(log: DataFrame) -> DataFrame:
    """As ``build_rolling_features``, but a team's history starts anew each season.

    Games whose id tells no season count as one season.
    """
    season = season_label(F.col("game_id"))
    keyed = log.withColumns({"season": season, "team_season": F.when(F.col("team_id").isNotNull(), F.struct("team_id", season.alias("season")))})
    return prior_rolling_means(keyed, ROLLING_STATS, WINDOWS, "team_season", GAME_ORDER, columns=["season", *IDENTITY])


def team_current_form(log: DataFrame) -> DataFrame:
    """Each team's means over its latest 5 and 10 logged games, going into its next one."""
    form = trailing_means(log, ROLLING_STATS, WINDOWS, "team_id", GAME_ORDER)
    return form.select("team_id", "games", F.col("last_game_id"), *avg_columns())


def build_model_data(log: DataFrame, side_order=("team_id", "loaded_at")) -> DataFrame:
    """One matchup row per game: both sides' statistics, prior means and differences.

    Plan: one exchange on team for the rolling windows and one on game for
    pairing; no self-join (see ``pair_rolled_rows``).
    """
    rolled = prior_rolling_means(log, ROLLING_STATS, WINDOWS, "team_id", GAME_ORDER, together=True)
    return pair_rolled_rows(rolled, side_order)


def training_data(log: DataFrame) -> DataFrame:
    """The complete matchup rows with all that training reads: the features, and the goals that tell who won.

    The plan is that of ``build_model_data``, but only the columns that pairing and training need are moved.
    """
    rolled = prior_rolling_means(log, ROLLING_STATS, WINDOWS, "team_id", GAME_ORDER, columns=[*IDENTITY, "loaded_at", "goals_for"], complete=True)
    return pair_rolled_rows(rolled, base=["goals_for"])


def side_rows(log: DataFrame) -> DataFrame:
    """Each game's first two rows by team id, numbered and labelled home and away."""
    return assign_sides(log).select("game_id", "team_id", "team_name", "game_date",
                                    "team_row_number", "side")


def side_rows_with_rolling(log: DataFrame) -> DataFrame:
    """Side rows joined to the rolling export on game, team, name and date."""
    return attach_rolling(side_rows(log), build_rolling_features(log))


def home_win_labels(model_data: DataFrame) -> DataFrame:
    return label_home_win(model_data).select(
        "game_id", "home_goals_for", "away_goals_for", "home_team_win")
