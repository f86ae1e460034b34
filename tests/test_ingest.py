import datetime
import json

import pytest
from pyspark.sql import functions as F

from rinkcast.operators import ingest as I
from rinkcast.sources.responses import BadResponse, current_fields, current_responses, usable

# The responses below are made up for the tests: small hand-written bodies with
# the dirt real crawls contain (bad nodes, absent and null fields, retries).

T0 = datetime.datetime(2025, 10, 2)


def _attempts(spark, rows):
    """rows: (source, league, key, id, minutes, status, body)"""
    data = [(s, lg, k, i, T0 + datetime.timedelta(minutes=m), st, b) for s, lg, k, i, m, st, b in rows]
    return spark.createDataFrame(data, "source string, league_code string, request_key string, response_id long, "
                                       "fetched_at timestamp, status int, body string")


def _game(gid, gtype=2, state="OFF", home=(1, "AAA", 3), away=(2, "BBB", 2), **extra):
    g = {"id": gid, "gameType": gtype, "gameState": state, "gameDate": "2025-10-05",
         "homeTeam": {"id": home[0], "abbrev": home[1], "score": home[2]},
         "awayTeam": {"id": away[0], "abbrev": away[1], "score": away[2]}}
    g.update(extra)
    return g


def _page(days):
    return json.dumps({"nextStartDate": "2025-10-08", "gameWeek": days})


def _pages(spark, pages):
    rows = [("schedule_responses", "L1", key, i, i, 200, body) for i, (key, body) in enumerate(pages)]
    return current_responses(_attempts(spark, rows))


def test_usable_and_current(spark):
    rows = [("summary_responses", None, "g1", 1, 0, 500, None),
            ("summary_responses", None, "g1", 2, 1, 200, '{"data": [}'),
            ("summary_responses", None, "g1", 3, 2, 200, '{"data": []}'),
            ("summary_responses", None, "g2", 4, 0, 429, "upstream request timeout"),
            ("summary_responses", None, "g3", 5, 0, 200, "[1, 2]")]
    cur = current_responses(_attempts(spark, rows)).collect()
    assert [(r["request_key"], r["response_id"], r["attempts"]) for r in cur] == [("g1", 3, 3)]


def test_bad_nodes_do_not_spoil_valid_games(spark):
    page = _page([5, {"date": "2025-10-04", "games": "TBD"},
                  {"date": "2025-10-05", "games": [3, _game(11), _game(12, gtype=3), _game(13, state="FUT"),
                                                   _game(14, gtype=None)]}])
    sched = I.flatten_schedule(_pages(spark, [("2025-10-04", page)])).collect()
    assert [r["game_id"] for r in sched] == ["11"]
    assert sched[0]["game_date"] == datetime.date(2025, 10, 5)


def test_first_listing_wins(spark):
    p1 = _page([{"date": "2025-10-05", "games": [_game(21, home=(1, "AAA", 3))]}])
    p2 = _page([{"date": "2025-10-09", "games": [_game(21, home=(1, "AAA", 9))]}])
    sched = I.flatten_schedule(_pages(spark, [("2025-10-11", p2), ("2025-10-04", p1)])).collect()
    assert sched[0]["home_score"] == 3


def test_detail_keeps_repeats_and_defaults(spark):
    g = _game(31)
    del g["gameDate"]
    p = _page([{"date": "2025-10-05", "games": [g, _game(31, venue={"default": None})]}])
    rows = I.flatten_schedule_detail(_pages(spark, [("2025-10-04", p)])).collect()
    assert len(rows) == 2 and rows[0]["date"] == "Unknown" and rows[0]["venue"] == ""
    assert rows[1]["venue"] == "" and rows[0]["game_type"] == "regular"


def test_all_games_dated_by_day(spark):
    p = _page([{"date": "2025-10-06", "games": [_game(41, gtype=1, state="FUT")]}])
    rows = I.flatten_all_games(_pages(spark, [("2025-10-04", p)])).collect()
    assert rows[0]["game_date"] == datetime.date(2025, 10, 6) and rows[0]["game_id"] == "41"


def test_boxscore_totals_sides(spark):
    body = {"homeTeam": {"id": 1}, "awayTeam": {"id": 0},
            "playerByGameStats": {
                "homeTeam": {"forwards": [{"hits": 2}, {"hits": None}, {}], "defense": [{"pim": 4}]},
                "awayTeam": {"forwards": [{"hits": 5}]}}}
    box = _attempts(spark, [("boxscore_responses", None, "51", 1, 0, 200, json.dumps(body))])
    sched = spark.createDataFrame([("51",)], "game_id string")
    rows = I.boxscore_team_totals(sched, current_fields(box, {"sides": I.boxscore_sides(F.col("parsed"))})).collect()
    assert [(r["team_id"], r["hits"], r["pims"]) for r in rows] == [(1, 2, 4)]


def test_boxscore_side_without_players_gives_zeros(spark):
    body = {"homeTeam": {"id": 7}, "awayTeam": {}, "playerByGameStats": {}}
    box = _attempts(spark, [("boxscore_responses", None, "52", 1, 0, 200, json.dumps(body))])
    sched = spark.createDataFrame([("52",)], "game_id string")
    rows = I.boxscore_team_totals(sched, current_fields(box, {"sides": I.boxscore_sides(F.col("parsed"))})).collect()
    assert [(r["team_id"], r["hits"], r["powerPlayGoals"]) for r in rows] == [(7, 0, 0)]


def test_player_lines_absent_versus_null(spark):
    body = {"homeTeam": {"id": 1}, "awayTeam": {"id": 2},
            "playerByGameStats": {"homeTeam": {"forwards": [{"playerId": 5, "name": {"default": "Ü. Ølsen"},
                                                             "hits": None}]},
                                  "awayTeam": {"goalies": [{"playerId": 6, "toi": "60:00"}]}}}
    box = _attempts(spark, [("boxscore_responses", None, "61", 1, 0, 200, json.dumps(body))])
    games = spark.createDataFrame([("61",)], "game_id string")
    rows = {r["player_id"]: r for r in I.flatten_player_lines(games, current_fields(box, {"lines": I.player_lines(F.col("parsed"))})).collect()}
    assert rows[5]["hits"] is None and rows[5]["goals"] == 0 and rows[5]["time_on_ice"] == "0"
    assert rows[5]["player_name"] == "Ü. Ølsen" and rows[5]["home_away"] == "home"
    assert rows[6]["time_on_ice"] == "60:00" and rows[6]["home_away"] == "away"
    totals = I.player_line_totals(I.flatten_player_lines(games, current_fields(box, {"lines": I.player_lines(F.col("parsed"))}))).collect()
    assert sorted((r["team_id"], r["hits"]) for r in totals) == [(1, 0), (2, 0)]


def test_summaries_first_entry_per_team(spark):
    body = {"data": [{"teamId": 1, "goalsFor": 3}, {"teamId": 1, "goalsFor": 9}, {"teamId": 2, "goalsFor": 1}, 7]}
    summ = _attempts(spark, [("summary_responses", None, "71", 1, 0, 200, json.dumps(body))])
    sched = spark.createDataFrame([("71", datetime.date(2025, 10, 5))], "game_id string, game_date date")
    rows = sorted((r["team_id"], r["goals_for"]) for r in I.team_summaries(sched, current_fields(summ, {"entries": I.summary_entries(F.col("parsed"))})).collect())
    assert rows == [(1, 3), (2, 1)]


def test_summaries_without_team_ids_count_as_one_team(spark):
    body = {"data": [{"goalsFor": 3}, {"teamId": None, "goalsFor": 9}, {"teamId": 2, "goalsFor": 1}]}
    summ = _attempts(spark, [("summary_responses", None, "72", 1, 0, 200, json.dumps(body))])
    kept = lambda **how: current_fields(summ, {"e": I.summary_entries(F.col("parsed"), **how)}).first()["e"]
    assert [(e["team_id"], e["goals_for"]) for e in kept()] == [(None, 3), (2, 1)]
    assert len(kept(dedupe=False)) == 3


def test_choosing_a_response_shuffles_no_bodies(spark, tmp_path):
    """Only ids, times and taken fields reach the exchange; the second read sends ids to the bodies."""
    rows = [("summary_responses", None, f"g{i}", i, 0, 200, json.dumps({"data": [{"teamId": 1}]})) for i in range(50)]
    _attempts(spark, rows).write.parquet(str(tmp_path / "t"))
    attempts = spark.read.parquet(str(tmp_path / "t"))
    fields = current_fields(attempts, {"entries": I.summary_entries(F.col("parsed"))})
    for frame in (fields, current_responses(attempts)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        exchanges = plan.split("Exchange")[1:]
        assert exchanges and not any("body" in e.splitlines()[1] for e in exchanges if not e.startswith("("))


def test_standings_latest_snapshot(spark):
    old = json.dumps({"standings": [{"teamAbbrev": {"default": "OLD"}}]})
    new = json.dumps({"standings": [{"teamAbbrev": {"default": "AAA"}}, {"teamAbbrev": {}}, 4,
                                    {"teamAbbrev": {"default": "AAA"}}]})
    st = _attempts(spark, [("standings_responses", "L1", "2025-10-01", 1, 0, 200, old),
                           ("standings_responses", "L1", "2025-10-02", 2, 0, 200, new)])
    rows = I.flatten_standings_teams(current_responses(st)).orderBy("list_position").collect()
    assert [r["team_abbrev"] for r in rows] == ["AAA", None, None, "AAA"]


def test_page_range_keeps_later_games(spark):
    p = _page([{"date": "2026-05-02", "games": [_game(81)]}])
    pages = I.pages_between(_pages(spark, [("2026-04-30", p), ("not-a-date", p)]), "2025-10-01", "2026-04-30")
    assert [r["game_id"] for r in I.flatten_schedule(pages).collect()] == ["81"]


def test_strict_collection_fails_on_error(spark, tmp_path):
    from rinkcast.plans import collect as C
    base = str(tmp_path)
    page = _page([{"date": "2025-10-05", "games": [_game(91)]}])
    sched = spark.createDataFrame([(1, "2025-10-04", "L1", 200, T0, page)],
                                  "response_id long, request_key string, league_code string, status int, "
                                  "fetched_at timestamp, body string")
    sched.write.parquet(f"{base}/schedule_responses.parquet")
    other = "response_id long, request_key string, status int, fetched_at timestamp, body string"
    spark.createDataFrame([(1, "91", 500, T0, None)], other).write.parquet(f"{base}/summary_responses.parquet")
    spark.createDataFrame([(1, "91", 200, T0, '{"homeTeam": {"id": 1}}')], other).write.parquet(
        f"{base}/boxscore_responses.parquet")
    with pytest.raises(BadResponse):
        C.collect_season(spark, base)
    rows = C.collect_season(spark, base, strict=False).collect()
    assert rows == []


def test_strict_pages_fail_on_final_error(spark, tmp_path):
    from rinkcast.sources.responses import strict_pages
    base = str(tmp_path)
    page = _page([{"date": "2025-10-05", "games": []}])
    spark.createDataFrame([(1, "2025-10-04", "L1", 500, T0, None),
                           (2, "2025-10-04", "L1", 200, T0 + datetime.timedelta(seconds=5), page),
                           (3, "2025-10-11", "L1", 200, T0, page),
                           (4, "2025-10-11", "L1", 502, T0 + datetime.timedelta(seconds=5), None)],
                          "response_id long, request_key string, league_code string, status int, "
                          "fetched_at timestamp, body string").write.parquet(f"{base}/schedule_responses.parquet")
    with pytest.raises(BadResponse):
        strict_pages(spark, base)


def test_page_listing_stats(spark):
    p = _page([7, {"date": "2025-10-05", "games": [_game(1), 3, _game(2, gtype=1)]},
               {"date": "2025-10-09", "games": "TBD"}])
    rows = I.page_listing_stats(_pages(spark, [("2025-10-04", p)])).collect()
    assert [(r["listed_games"], r["last_day"]) for r in rows] == [(2, "2025-10-09")]
