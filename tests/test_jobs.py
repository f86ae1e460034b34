"""Whole jobs on small hand-made rows, and training against an independent fit in NumPy."""

import datetime
import json

import numpy as np
import pytest

from rinkcast.operators.model import LogisticModel, Scaler, model_from_rows
from rinkcast.plans import collect as C
from rinkcast.plans import training as TR
from rinkcast.plans.features import build_model_data

T0 = datetime.datetime(2025, 10, 2)


def _model():
    return LogisticModel(Scaler(["b", "a", "c"], np.array([1.0, 2.0, 3.0]), np.array([1.0, 0.5, 2.0])), np.array([0.5, -0.5, 0.7]), 0.25)


def test_stored_model_scores_alike(spark, tmp_path):
    TR.model_table(spark, _model()).write.parquet(f"{tmp_path}/model")
    back = model_from_rows(spark.read.parquet(f"{tmp_path}/model").collect())
    assert back.scaler.features == ["b", "a", "c"] and back.intercept == 0.25
    for stored, own in ((back.coef, _model().coef), (back.scaler.mean, _model().scaler.mean), (back.scaler.scale, _model().scaler.scale)):
        assert stored.tolist() == own.tolist()


def test_coefficients_by_magnitude_then_name(spark):
    rows = TR.coefficient_table(spark, _model()).orderBy("coef_rank").collect()
    assert [(r["feature"], r["coefficient"], r["abs_coefficient"]) for r in rows] == [("c", 0.7, 0.7), ("a", -0.5, 0.5), ("b", 0.5, 0.5)]
    assert [r["feature"] for r in TR.coefficient_table(spark, _model(), top=2).orderBy("coef_rank").collect()] == ["c", "a"]


def test_unmatched_team_rows_have_null_totals(spark):
    names = [c for c in C.TEAM_GAME_COLUMNS if c not in C.TOTALS]
    team = spark.createDataFrame([tuple("g" if c == "game_id" else i for c in names) for i in (1, 2)],
                                 ", ".join(f"{c} {'string' if c == 'game_id' else 'long'}" for c in names))
    totals = spark.createDataFrame([("g", 1, *[0] * 6)], "game_id string, team_id long, " + ", ".join(f"{c} long" for c in C.TOTALS))
    found = {r["team_id"]: [r[c] for c in C.TOTALS] for r in C.merge_team_game(team, totals).collect()}
    assert found == {1: [0] * 6, 2: [None] * 6}


def test_order_puts_missing_keys_last(spark):
    df = spark.createDataFrame([("b", None), (None, 1), ("b", 2), ("a", 9)], "game_id string, team_id long")
    assert [tuple(r) for r in C.ordered(df, "game_id", "team_id").collect()] == [("a", 9), ("b", 2), ("b", None), (None, 1)]


def _scheduled(spark, base, bodies):
    """Made-up saved responses: schedule pages by date, and attempts at one summary and one boxscore."""
    envelope = "response_id long, request_key string, {}status int, fetched_at timestamp, body string"
    spark.createDataFrame([(i, key, "L1", status, T0, body) for i, (key, status, body) in enumerate(bodies)],
                          envelope.format("league_code string, ")).write.parquet(f"{base}/schedule_responses.parquet")
    for name, rows in (("summary", [(1, "1", 500, T0, None), (2, "1", 200, T0, '{"data": []}'), (3, "2", 200, T0, '{"da')]),
                       ("boxscore", [(1, "1", 404, T0, "gone")])):
        spark.createDataFrame(rows, envelope.format("")).write.parquet(f"{base}/{name}_responses.parquet")


def _page(*games):
    return json.dumps({"gameWeek": [{"date": "2025-10-05", "games": [
        {"id": i, "gameType": 2, "gameState": "OFF", "homeTeam": {"id": 1, "score": score}, "awayTeam": {"id": 2, "score": 0}}
        for i, score in games]}]})


def test_collection_reports(spark, tmp_path):
    base = str(tmp_path)
    _scheduled(spark, base, [("2025-10-04", 200, _page((1, 3), (2, 1))), ("2025-10-11", 200, _page((1, 4), (2, 1))), ("2025-10-18", 503, None)])
    missing = C.missing_game_responses(spark, base).collect()
    assert sorted((r["game_id"], r["endpoint"], r["attempts"], r["last_status"]) for r in missing) == [
        ("1", "boxscore", 1, 404), ("2", "boxscore", 0, None), ("2", "summary", 1, 200)]
    assert [tuple(r) for r in C.schedule_listing_conflicts(spark, base).collect()] == [("1", 2, 2, "2025-10-04", 3, 0)]
    counts = C.response_status_counts(spark, base, ["schedule_responses", "summary_responses"]).collect()
    assert sorted(tuple(r) for r in counts) == [
        ("schedule_responses", 200, 2, 2, 0), ("schedule_responses", 503, 1, 1, 1),
        ("summary_responses", 200, 2, 2, 1), ("summary_responses", 500, 1, 1, 1)]


def test_too_few_complete_games_fail(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/team_game_log.parquet")
    few = build_model_data(log).limit(29)
    with pytest.raises(TR.NotEnoughGames):
        TR.prepare(few, "script")
    assert TR.prepare(few, "notebook").n <= 29


def _auc(y, z):
    ahead = z[y == 1][:, None] - z[y == 0][None]
    return ((ahead > 1e-12).sum() + 0.5 * (np.abs(ahead) <= 1e-12).sum()) / ahead.size
