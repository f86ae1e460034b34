import duckdb

from rinkcast.plans import features as FE
from rinkcast.plans import features_sql as SQL
from tests.helpers import assert_same_rows


def _duck(path):
    con = duckdb.connect()
    con.sql(f"create view team_game_log as select * from '{path}/team_game_log.parquet'")
    return con


def test_current_form_matches_sql(spark, sf001):
    expected = _duck(sf001).sql(SQL.TEAM_CURRENT_FORM_SQL).df()
    got = FE.team_current_form(spark.read.parquet(f"{sf001}/team_game_log.parquet")).toPandas()
    assert_same_rows(expected, got)
