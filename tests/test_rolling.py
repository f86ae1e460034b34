import duckdb
import pytest
from pyspark.sql import functions as F

from rinkcast.operators.rolling import prior_rolling_means, trailing_means
from rinkcast.plans import features as FE
from rinkcast.plans import features_sql as SQL
from rinkcast.schemas import avg_columns
from tests.helpers import assert_same_rows, log_rows


def _one_team(spark, values, column="goals_for"):
    ids = [f"2020020000{i:05d}" for i in range(1, len(values) + 1)]
    return log_rows(spark, [{"game_id": g, "team_id": 7, column: v} for g, v in zip(ids, values)])


def _means(spark, df, stat):
    out = prior_rolling_means(df, [stat], (5, 10)).orderBy("game_id").collect()
    return [r[f"{stat}_avg5"] for r in out], [r[f"{stat}_avg10"] for r in out]


def test_full_windows_only(spark):
    m5, m10 = _means(spark, _one_team(spark, list(range(1, 15))), "goals_for")
    assert m5[:5] == [None] * 5 and m5[5:] == [3.0 + i for i in range(9)]
    assert m10[:10] == [None] * 10 and m10[10:] == [5.5, 6.5, 7.5, 8.5]


def test_missing_value_blanks_following_windows(spark):
    values = list(range(1, 15))
    values[2] = None
    m5, m10 = _means(spark, _one_team(spark, values), "goals_for")
    assert [i for i, v in enumerate(m5) if v is not None][0] == 8 and m5[8] == 6.0
    assert [i for i, v in enumerate(m10) if v is not None] == [13] and m10[13] == 8.5


def test_nan_counts_as_missing(spark):
    values = [float(v) for v in range(1, 15)]
    values[2] = float("nan")
    m5, _ = _means(spark, _one_team(spark, values, "shots_for"), "shots_for")
    assert m5[8] == 6.0 and all(v is None for v in m5[:8])


def test_text_order_of_ids(spark):
    df = log_rows(spark, [{"game_id": "9", "team_id": 1, "goals_for": 1}, {"game_id": "10", "team_id": 1, "goals_for": 2}]
                  + [{"game_id": f"2{i}", "team_id": 1, "goals_for": 0} for i in range(5)])
    out = prior_rolling_means(df, ["goals_for"], (5,))
    # Text order is 10, 20, 21, 22, 23, 24, 9: game 24 sees 10 and 20-23, and 9 comes last.
    rows = {r["game_id"]: r["goals_for_avg5"] for r in out.collect()}
    assert rows["24"] == pytest.approx(2 / 5)
    assert rows["9"] == pytest.approx(0.0)


def test_null_team_gets_null_means(spark):
    df = log_rows(spark, [{"game_id": f"g{i:02d}", "team_id": None, "goals_for": i} for i in range(12)])
    out = prior_rolling_means(df, ["goals_for"], (5,)).collect()
    assert all(r["goals_for_avg5"] is None for r in out)


def test_later_rows_never_change_earlier_means(spark):
    base = _one_team(spark, list(range(1, 15)))
    changed = base.withColumn("goals_for", F.when(F.col("game_id") == "202002000000012", 99).otherwise(F.col("goals_for")))
    a = prior_rolling_means(base, ["goals_for"], (5,)).orderBy("game_id").collect()
    b = prior_rolling_means(changed, ["goals_for"], (5,)).orderBy("game_id").collect()
    assert [r["goals_for_avg5"] for r in a[:12]] == [r["goals_for_avg5"] for r in b[:12]]


def test_teams_split_into_many_chunks_match_sql(spark, sf001):
    """Every row is a mark here, so each chunk has about eleven rows of its own and ten to look back on."""
    log = spark.read.parquet(f"{sf001}/team_game_log.parquet")
    split = prior_rolling_means(log, marks=1 << 20, chunk_marks=11).select(*FE.IDENTITY, *avg_columns()).toPandas()
    con = duckdb.connect()
    con.sql(f"create view team_game_log as select * from '{sf001}/team_game_log.parquet'")
    assert_same_rows(con.sql(SQL.ROLLING_FEATURES_SQL).df(), split)


def test_log_is_shuffled_once_for_the_windows(spark, sf001):
    log = spark.read.parquet(f"{sf001}/team_game_log.parquet")
    plan = prior_rolling_means(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(team_id" in plan


def test_rolling_features_match_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"create view team_game_log as select * from '{sf001}/team_game_log.parquet'")
    expected = con.sql(SQL.ROLLING_FEATURES_SQL).df()
    got = FE.build_rolling_features(spark.read.parquet(f"{sf001}/team_game_log.parquet")).toPandas()
    assert_same_rows(expected, got)


def test_rolling_by_date_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"create view team_game_log as select * from '{sf001}/team_game_log.parquet'")
    expected = con.sql(SQL.ROLLING_BY_DATE_SQL).df()
    got = FE.prior_rolling_means_by_date(spark.read.parquet(f"{sf001}/team_game_log.parquet")).toPandas()
    assert_same_rows(expected, got)


def test_current_form_equals_next_row_means(spark):
    df = _one_team(spark, list(range(1, 15)))
    form = trailing_means(df, ["goals_for"], (5, 10)).first()
    assert form["games"] == 14 and form["goals_for_avg5"] == 12.0 and form["goals_for_avg10"] == 9.5
