"""Predictions, backtests and multi-season collection against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rinkcast import jobs
from rinkcast.operators import ingest as I
from rinkcast.plans import collect as C
from rinkcast.plans.training import NotEnoughGames
from rinkcast.schemas import LIVE_CRAWL, LIVE_END, LIVE_START, ROLLING_STATS, SEASON_END, SEASON_START, WINDOWS
from rinkcast.sources.partitions import read_partitions
from rinkcast.sources.responses import BadResponse
from tests.helpers import assert_same_rows
from tests.test_ingest import T0, _game, _page
from tests.test_model import _numpy_fit


def _form(rows, shift):
    """Means over the last games of each team: before each game if ``shift`` is 1, up to it if 0."""
    rows = rows.sort_values(["team_id", "game_id"])
    stats = rows.groupby("team_id")[ROLLING_STATS].shift(shift).astype(float)
    return pd.concat([rows[["game_id", "team_id", "goals_for"]]] + [
        stats.groupby(rows.team_id).rolling(n, min_periods=n).mean().droplevel(0).add_suffix(f"_{n}") for n in WINDOWS], axis=1)


def _chances(train, labels, test):
    """Probabilities by the balanced model fitted in NumPy."""
    n, ones = len(labels), labels.sum()
    b = _numpy_fit(train, labels.astype(float), np.where(labels == 1, n / (2 * ones), n / (2 * (n - ones))))
    sd = train.std(0)
    return 1 / (1 + np.exp(-(b[0] + (test - train.mean(0)) / np.where(sd == 0, 1, sd) @ b[1:])))


def _sides(games, form, keys):
    stats = list(form.columns[3:])
    for side in ("home", "away"):
        games = games.merge(form.rename(columns={"team_id": f"{side}_team_id", "goals_for": f"{side}_goals",
                                                 **{s: f"{side}_{s}" for s in stats}})[
            [*keys, f"{side}_team_id", f"{side}_goals", *[f"{side}_{s}" for s in stats]]], how="left", on=[*keys, f"{side}_team_id"])
    home, away = (games[[f"{side}_{s}" for s in stats]].to_numpy(float) for side in ("home", "away"))
    return games, np.hstack([home, away, home - away])


def test_upcoming_keeps_first_listing_and_drops_finished(spark):
    days = lambda *games: _page([{"date": "2025-10-05", "games": list(games)}])
    ahead = lambda gid, **more: _game(gid, state="FUT", **more)
    pages = [("2025-10-04", days(ahead(1), ahead(2), ahead(3, gtype=3), _game(4, state="PPD"), _game(5))),
             ("2025-10-11", days(ahead(1, home=(9, "ZZZ", None)), _game(2)))]
    table = spark.createDataFrame([("L1", day, body) for day, body in pages], "league_code string, request_key string, body string")
    assert [(r["game_id"], r["home_team_id"]) for r in I.upcoming_games(table).collect()] == [("1", 1)]


def test_seasons_are_collected_apart_and_replaced_together(spark, sf001, tmp_path):
    output, crawls = str(tmp_path / "seasons"), ("", LIVE_CRAWL)
    now, live = ("20252026", SEASON_START, SEASON_END), ("20262027", LIVE_START, LIVE_END)
    both = C.collect_seasons(spark, sf001, [live, now], output, crawls).toPandas()
    alone = C.collect_season(spark, sf001).toPandas()
    assert_same_rows(both[both.season == "2025_26"].drop(columns="season"), alone)
    assert set(both.season) == {"2025_26", "2026_27"}
    # A rerun over fewer dates replaces that season only.
    C.collect_seasons(spark, sf001, [(live[0], LIVE_START, "2026-11-30")], output, crawls)
    counts = lambda: {name: dict(map(tuple, read_partitions(spark, output, name).groupBy("season").count().collect()))
                      for name in ("schedule", "team_gamelog", "team_from_players", "team_game")}
    after = counts()
    assert after["team_game"]["2025_26"] == len(alone) and 0 < after["team_game"]["2026_27"] < (both.season == "2026_27").sum()
    # Without boxscores of the live crawl its season fails, and nothing is written.
    for table in ("schedule_responses", "summary_responses", "boxscore_responses"):
        for crawl in crawls:
            part = spark.read.parquet(f"{sf001}/{crawl}{table}.parquet")
            part.limit(0 if crawl and "boxscore" in table else 1 << 30).write.parquet(str(tmp_path / "part" / f"{crawl}{table}.parquet"))
    with pytest.raises(BadResponse):
        C.collect_seasons(spark, str(tmp_path / "part"), [now, live], output, crawls)
    assert counts() == after


def test_player_totals(spark):
    # Made-up lines: two names, a bench game, odd clock texts and missing counts.
    zero = dict.fromkeys(("assists", "points", "shots", "hits", "blocked_shots", "giveaways", "takeaways", "pims"), 0)
    lines = [("202502000000001", 1, "A", "62:05", 1), ("202502000000001", 1, None, "00:10", None), ("202502000000002", 1, "B", "00:00", 2),
             ("202502000000003", 1, "B", "soon", 0), ("202602000000001", 1, None, "1:00", 1), ("x", None, "C", "1:00", 1)]
    table = spark.createDataFrame(lines, "game_id string, player_id long, player_name string, time_on_ice string, goals long")
    out = {r["season"]: r for r in I.player_season_totals(table.withColumns({c: F.lit(v) for c, v in zero.items()})).collect()}
    assert set(out) == {"2025_26", "2026_27"}
    assert (out["2025_26"]["games"], out["2025_26"]["seconds_on_ice"], out["2025_26"]["goals"]) == (1, 3735, 3)
    assert out["2025_26"]["player_name"] in ("A", "B") and out["2026_27"]["player_name"] is None


def test_form_that_restarts_each_season(spark, sf001):
    found = jobs.rolling_form_by_season_reset(spark, sf001).toPandas()
    log = pd.read_parquet(f"{sf001}/team_game_log.parquet")
    assert len(found) == len(log)
    log = log[log.team_id.notna()].sort_values(["team_id", "game_id", "loaded_at"])
    key = [log.team_id, log.game_id.str[:4]]
    means = log.hits.groupby(key).shift(1).groupby(key).rolling(5, min_periods=5).mean()
    assert found.hits_avg5.notna().sum() == means.notna().sum() > 0
    assert found.hits_avg5.sum() == pytest.approx(means.sum())
