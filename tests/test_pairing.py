import datetime
import struct

import duckdb
from pyspark.sql import functions as F

from rinkcast.operators.pairing import assign_sides, attach_rolling, label_home_win, model_columns, pair_games
from rinkcast.plans import features as FE
from rinkcast.plans import features_sql as SQL
from rinkcast.schemas import ROLLING_STATS
from rinkcast.session import batches_by_rows
from tests.helpers import assert_same_rows, log_rows


def _rows(game, teams, **extra):
    return [{"game_id": game, "team_id": t, "team_name": f"T{t}", "goals_for": 1, **extra} for t in teams]


def test_model_columns_layout():
    cols = model_columns()
    assert len(cols) == 103 and cols[0] == "game_id"
    assert cols[1] == "home_team_id" and cols[39] == "home_rolling_team_row_number"
    assert cols[-1] == "matchup_pims_avg10" and cols[79] == "matchup_goals_for_avg5"


def test_group_sizes(spark):
    log = log_rows(spark, _rows("g1", [5]) + _rows("g2", [5, 6]) + _rows("g3", [5, 6, 7]))
    paired = FE.build_model_data(log).collect()
    got = {r["game_id"]: (r["home_team_id"], r["away_team_id"]) for r in paired}
    assert got == {"g2": (5, 6), "g3": (5, 6)}


def test_lower_id_is_home(spark):
    log = log_rows(spark, _rows("g1", [20, 3]))
    r = FE.build_model_data(log).first()
    assert (r["home_team_id"], r["away_team_id"]) == (3, 20)
    assert r["home_rolling_team_row_number"] == 0 and r["away_rolling_team_row_number"] == 1


def test_duplicate_rolling_key_drops_game(spark):
    log = log_rows(spark, _rows("g1", [1, 2]) + _rows("g1", [2]) + _rows("g2", [1, 2]))
    assert [r["game_id"] for r in FE.build_model_data(log).collect()] == ["g2"]
    sided = attach_rolling(assign_sides(log), FE.build_rolling_features(log))
    assert [r["game_id"] for r in pair_games(sided).collect()] == ["g2"]


def test_null_dates_match_in_join(spark):
    log = log_rows(spark, _rows("g1", [1, 2], game_date=None))
    joined = FE.side_rows_with_rolling(log).collect()
    assert len(joined) == 2


def test_empty_input_keeps_schema(spark):
    log = log_rows(spark, _rows("g1", [1]))
    out = FE.build_model_data(log)
    assert out.count() == 0 and len(out.columns) == 103


def test_labels(spark):
    df = spark.createDataFrame([(3, 2), (2, 3), (2, 2), (None, 1)], "home_goals_for long, away_goals_for long")
    assert [r[0] for r in label_home_win(df).select("home_team_win").collect()] == [1, 0, 0, 0]


def test_swapping_sides_negates_differences(spark):
    rows = []
    for i in range(12):
        rows += [{"game_id": f"g{i:02d}", "team_id": 1, "goals_for": i, "loaded_at": datetime.datetime(2020, 1, 1)},
                 {"game_id": f"g{i:02d}", "team_id": 2, "goals_for": 2 * i, "loaded_at": datetime.datetime(2020, 1, 1)}]
    log = log_rows(spark, rows)
    flipped = log.withColumn("__r", F.when(F.col("team_id") == 1, 1).otherwise(0))
    a = FE.build_model_data(log).filter("game_id = 'g11'").first()
    from rinkcast.operators.pairing import pair_rolled_rows
    from rinkcast.operators.rolling import prior_rolling_means
    b = pair_rolled_rows(prior_rolling_means(flipped).drop("__r").join(
        flipped.select("game_id", "team_id", "__r"), ["game_id", "team_id"]), ("__r", "team_id")) \
        .filter("game_id = 'g11'").first()
    assert a["matchup_goals_for_avg5"] == -b["matchup_goals_for_avg5"]


def test_model_data_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"create view team_game_log as select * from '{sf001}/team_game_log.parquet'")
    expected = con.sql(SQL.MODEL_DATA_SQL).df()
    got = FE.build_model_data(spark.read.parquet(f"{sf001}/team_game_log.parquet")).toPandas()
    assert_same_rows(expected, got)


def test_teams_and_games_may_go_on_in_the_next_batch(spark, sf0001):
    """Tasks read two rows at a time here, so nearly every window, and many games, lie across batches."""
    log = spark.read.parquet(f"{sf0001}/team_game_log.parquet")
    log = log.unionByName(log.filter("game_id like '%7'"))
    whole = FE.build_model_data(log).toPandas()
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "2")
    try:
        assert_same_rows(whole, FE.build_model_data(log).toPandas())
    finally:
        spark.conf.set(limit, before)


def test_matchups_need_no_window_over_single_games(spark):
    plan = FE.build_model_data(log_rows(spark, _rows("g1", [1, 2])))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_means_in_one_array_pair_like_separate_ones(spark, sf001):
    from rinkcast.operators.pairing import pair_rolled_rows
    from rinkcast.operators.rolling import MEANS, prior_rolling_means
    log = spark.read.parquet(f"{sf001}/team_game_log.parquet")
    together = prior_rolling_means(log, together=True)
    assert together.columns == [*log.columns, MEANS]
    one, many = pair_rolled_rows(together), pair_rolled_rows(prior_rolling_means(log))
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()


def test_complete_means_are_the_bytes_of_the_array(spark, sf0001):
    from rinkcast.operators.rolling import MEANS, prior_rolling_means
    log = spark.read.parquet(f"{sf0001}/team_game_log.parquet").dropDuplicates(["game_id", "team_id"])
    arrays = {(r["game_id"], r["team_id"]): r[MEANS] for r in prior_rolling_means(log, together=True).collect()}
    packed = prior_rolling_means(log, columns=["game_id", "team_id"], complete=True).collect()
    assert len(packed) == len(arrays) and {r[MEANS] is None for r in packed} == {True, False}
    for r in packed:
        whole = arrays[r["game_id"], r["team_id"]]
        assert r[MEANS] == (None if None in whole else struct.pack("24d", *whole))


def test_training_moves_no_statistic_that_it_does_not_read(spark, sf0001):
    plan = FE.training_data(spark.read.parquet(f"{sf0001}/team_game_log.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert not [line for line in plan.splitlines() if "MapInArrow" in line and "point_pct" in line]


def test_training_data_are_the_complete_games(spark, sf001):
    log = spark.read.parquet(f"{sf001}/team_game_log.parquet")
    found = FE.training_data(log)
    assert "home_team_name" not in found.columns
    whole = FE.build_model_data(log).select(*found.columns).dropna(subset=[c for c in found.columns if "_avg" in c])
    assert_same_rows(whole.toPandas(), found.toPandas())


def test_an_incomplete_row_keeps_its_place_in_a_game(spark):
    """Game g11's first row has no means, so the game drops out; its second and third rows make no game of their own."""
    log = log_rows(spark, [{"game_id": f"g{i:02d}", "team_id": t, **{s: 1 if s.startswith("goals") else 1.0 for s in ROLLING_STATS}}
                           for i in range(12) for t in (2, 3)] + [{"game_id": "g11", "team_id": 1, "goals_for": 1}])
    assert [r["game_id"] for r in FE.training_data(log).collect()] == ["g10"]


def test_batches_are_bounded_by_rows_only_within(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    with batches_by_rows(spark):
        assert spark.conf.get(name) == str(2**31 - 1)
    assert spark.conf.get(name) == before
