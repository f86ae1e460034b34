"""Named jobs: each takes a session and the folder holding the stored tables.

Every job reads the stored tables and returns a DataFrame. Jobs that must also
write tables put them under a fresh folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.operators import ingest as I
from rinkcast.operators import metrics as M
from rinkcast.operators.model import model_from_rows, score, select_features
from rinkcast.operators.ordering import expanding_folds as fold_rows
from rinkcast.operators.pairing import pair_rolled_rows
from rinkcast.plans import collect as C
from rinkcast.plans import features as FE
from rinkcast.plans import maintenance as MT
from rinkcast.plans import outlook as OU
from rinkcast.plans import quality as Q
from rinkcast.plans import season as S
from rinkcast.plans import training as TR
from rinkcast.schemas import LIVE_CRAWL, LIVE_END, LIVE_START, RESPONSE_TABLES, SEASON_END, SEASON_START
from rinkcast.session import batches_by_rows, stash, work_path
from rinkcast.sources.responses import current_responses, read_responses, strict_pages
from rinkcast.sources.store import read_committed
from rinkcast.sources.tables import team_game_log


def _log(spark, base):
    return team_game_log(spark, base)


def _model_data(spark, base):
    return FE.build_model_data(_log(spark, base))


def _training_data(spark, base):
    return FE.training_data(_log(spark, base))


# Features -------------------------------------------------------------------

def build_rolling_features(spark: SparkSession, base: str) -> DataFrame:
    """Prior 5/10-game means per team; writes the full table and the export."""
    full = FE.rolling_full(_log(spark, base))
    out = work_path(spark, "rolling")
    with batches_by_rows(spark):
        full.write.parquet(f"{out}/rolling_full")
    FE.rolling_export(spark.read.parquet(f"{out}/rolling_full")).write.parquet(f"{out}/rolling_export")
    return spark.read.parquet(f"{out}/rolling_export")


def rolling_full_table(spark: SparkSession, base: str) -> DataFrame:
    full = FE.rolling_full(_log(spark, base))
    out = work_path(spark, "rolling_full")
    with batches_by_rows(spark):
        full.write.parquet(out)
    # Files are read in no set order, so the rows are sorted here, and only here.
    return FE.by_game_and_team(spark.read.parquet(out))


def prior_rolling_means_by_date(spark, base):
    return FE.prior_rolling_means_by_date(_log(spark, base))


def rolling_form_by_season_reset(spark, base):
    return FE.rolling_form_by_season(_log(spark, base))


def team_current_form(spark, base):
    return FE.team_current_form(_log(spark, base))


def assign_sides(spark, base):
    return FE.side_rows(_log(spark, base))


def attach_rolling_features(spark, base):
    return FE.side_rows_with_rolling(_log(spark, base))


def build_model_data(spark, base):
    return _model_data(spark, base)


def pair_games(spark, base):
    return _model_data(spark, base)


def home_win_labels(spark, base):
    return FE.home_win_labels(_model_data(spark, base))


def feature_columns(spark, base):
    cols = _model_data(spark, base).columns
    rows = [(p, i + 1, f) for p in ("script", "notebook") for i, f in enumerate(select_features(cols, p))]
    return spark.createDataFrame(rows, "preset string, list_position int, feature string")


def game_row_anomalies(spark, base):
    return Q.game_row_anomalies(_log(spark, base))


def team_season_records(spark, base):
    return Q.team_season_records(MT.dedupe_first_loaded(_log(spark, base)))


def dataset_summary(spark, base):
    log = _log(spark, base)
    return Q.dataset_summary(spark, log, FE.build_model_data(log))


# Training -------------------------------------------------------------------

def _prepared(spark, base, preset, enforce=True):
    return TR.prepare(_training_data(spark, base), preset, enforce)


def complete_feature_rows(spark, base):
    out = None
    for p in TR.prepare_games(_training_data(spark, base), "script", "notebook"):
        part = p.rows.select(F.lit(p.preset).alias("preset"), "game_id", "home_team_win", "row_index")
        out = part if out is None else out.unionByName(part)
    return out


def chronological_split(spark, base):
    out = None
    for p in TR.prepare_games(_training_data(spark, base), "script", "notebook"):
        part = p.rows.select(F.lit(p.preset).alias("preset"), "game_id", "row_index", "split")
        out = part if out is None else out.unionByName(part)
    return out


def expanding_folds(spark, base):
    p = TR.prepare_games(_training_data(spark, base), "script")[0]
    rows = fold_rows(p.games.filter("split = 'train'"), p.m)
    return rows.select(F.col("fold").cast("int"), "game_id", "row_index", "role")


def standardize_features(spark, base):
    from rinkcast.operators.model import fit_scaler, scaler_frame
    p = _prepared(spark, base, "script")
    return scaler_frame(spark, fit_scaler(p.train, p.features)).select("feature", "list_position", "mean", "scale")


def balanced_class_weights(spark, base):
    p = TR.prepare_games(_training_data(spark, base), "script")[0]
    counts = p.train.groupBy("home_team_win").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.withColumn("weight", F.lit(float(p.m)) / (F.lit(2.0) * F.col("row_count")))


def _fit_terms(spark, base, preset):
    p = _prepared(spark, base, preset)
    model = TR.fit_prepared(p)
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def fit_logistic_script(spark, base):
    return _fit_terms(spark, base, "script")


def fit_logistic_notebook(spark, base):
    return _fit_terms(spark, base, "notebook")


def _holdout(spark, base, preset="script"):
    p = _prepared(spark, base, preset)
    model = TR.fit_prepared(p)
    return p, model, score(p.test, model)


def score_holdout(spark, base):
    _, _, scored = _holdout(spark, base)
    return scored.select("game_id", "home_team_win", "probability", "prediction")


def prior_baseline_accuracy(spark, base):
    p = TR.prepare_games(_training_data(spark, base), "script")[0]
    return M.prior_baseline(spark, p.games)


def holdout_accuracy(spark, base):
    return M.accuracy(_holdout(spark, base)[2])


def holdout_roc_auc(spark, base):
    return M.roc_auc(_holdout(spark, base)[2])


def classification_report(spark, base):
    return M.classification_report(_holdout(spark, base)[2])


def confusion_matrix(spark, base):
    return M.confusion_matrix(_holdout(spark, base, "notebook")[2])


def time_series_cv_auc(spark, base):
    return TR.fold_aucs(spark, _prepared(spark, base, "script"))


def cv_auc_summary(spark, base):
    return M.cv_summary(time_series_cv_auc(spark, base))


def rank_coefficients(spark, base):
    p = _prepared(spark, base, "script")
    table = TR.coefficient_table(spark, TR.fit_prepared(p))
    out = work_path(spark, "coefficients")
    table.write.parquet(out)
    return spark.read.parquet(out)


def top_coefficients(spark, base):
    p = _prepared(spark, base, "notebook")
    return TR.coefficient_table(spark, TR.fit_prepared(p), top=25).select(
        "coef_rank", "feature", "coefficient", "abs_coefficient")


def _saved_model(spark, base):
    p = _prepared(spark, base, "script")
    model = TR.fit_prepared(p)
    out = work_path(spark, "model")
    TR.model_table(spark, model).write.parquet(out)
    return p, out


def save_model(spark, base):
    _, out = _saved_model(spark, base)
    return spark.read.parquet(out)


def score_with_saved_model(spark, base):
    p, out = _saved_model(spark, base)
    model = model_from_rows(spark.read.parquet(out).collect())
    return score(p.stored, model).select("game_id", "probability", "prediction")


def train_and_evaluate(spark, base):
    return TR.evaluate(spark, _training_data(spark, base), "script", work_path(spark, "train")).metrics


def train_and_evaluate_notebook(spark, base):
    return TR.evaluate(spark, _training_data(spark, base), "notebook", work_path(spark, "train")).metrics


# Current season ---------------------------------------------------------------

def build_model_data_true_sides(spark, base):
    return S.model_data_true_sides(spark, base)


def train_and_evaluate_true_sides(spark, base):
    return TR.evaluate(spark, S.model_data_true_sides(spark, base), "script").metrics


def build_model_data_with_archive(spark, base):
    return S.model_data_with_archive(spark, base, _log(spark, base))


def run_season_model(spark, base):
    out = work_path(spark, "season")
    C.collect_season(spark, base, f"{out}/collected", strict=True)
    S.rolled_season(read_committed(spark, f"{out}/collected", "team_game")).write.parquet(f"{out}/rolling")
    pair_rolled_rows(spark.read.parquet(f"{out}/rolling")).write.parquet(f"{out}/model_data")
    return TR.evaluate(spark, spark.read.parquet(f"{out}/model_data"), "script", f"{out}/train").metrics


def score_current_season(spark, base):
    archive = _log(spark, base)
    fitted = TR.fit_prepared(TR.prepare(FE.training_data(archive), "script"))
    out = work_path(spark, "archive_model")
    TR.model_table(spark, fitted).write.parquet(out)
    model = model_from_rows(spark.read.parquet(out).collect())
    with batches_by_rows(spark):
        return stash(S.score_games(S.model_data_with_archive(spark, base, archive, for_model=True), model), "current_scores")


def predict_upcoming_games(spark, base):
    return OU.predict_upcoming(spark, base, work_path(spark, "upcoming"))[0]


def project_season_wins(spark, base):
    return OU.project_wins(*OU.predict_upcoming(spark, base, work_path(spark, "upcoming")))


def backtest_seasons(spark, base):
    return OU.backtest_seasons(spark, OU.whole_log(spark, base, _log(spark, base)))


# Collection -----------------------------------------------------------------

def collect_seasons(spark, base):
    seasons = [("20252026", SEASON_START, SEASON_END), ("20262027", LIVE_START, LIVE_END)]
    return C.collect_seasons(spark, base, seasons, work_path(spark, "seasons"), ("", LIVE_CRAWL))


def player_season_totals(spark, base):
    live = C.player_lines(spark, base, LIVE_START, LIVE_END, (LIVE_CRAWL,))
    return I.player_season_totals(C.player_lines(spark, base).unionByName(live))


def scan_payloads_lenient(spark, base):
    return current_responses(read_responses(spark, base, *RESPONSE_TABLES))


def scan_payloads_strict(spark, base):
    return strict_pages(spark, base, "schedule_responses")


def pages_in_date_range(spark, base):
    return I.page_listing_stats(C.season_pages(spark, base))


def flatten_schedule(spark, base):
    return C.ordered(C.schedule(spark, base), "game_id")


def flatten_schedule_detail(spark, base):
    return I.flatten_schedule_detail(C.season_pages(spark, base))


def flatten_all_games(spark, base):
    from rinkcast.sources.responses import current_of
    return I.flatten_all_games(I.pages_between(current_of(spark, base, "schedule_responses"), SEASON_START, None))


def flatten_standings_teams(spark, base):
    from rinkcast.sources.responses import current_of
    return I.flatten_standings_teams(current_of(spark, base, "standings_responses"))


def flatten_team_summaries(spark, base):
    return I.team_summaries(C.schedule(spark, base), C.summaries(spark, base))


def boxscore_team_totals(spark, base):
    return I.boxscore_team_totals(C.schedule(spark, base), C.boxscores(spark, base))


def flatten_player_lines(spark, base):
    return C.player_lines(spark, base)


def player_line_totals(spark, base):
    return I.player_line_totals(flatten_player_lines(spark, base))


def collect_season(spark, base):
    out = work_path(spark, "collect")
    C.collect_season(spark, base, out, strict=True)
    return C.ordered(read_committed(spark, out, "team_game"), "game_id", "team_id")


def collect_season_lenient(spark, base):
    out = work_path(spark, "collect")
    C.collect_season(spark, base, out, strict=False)
    return C.ordered(read_committed(spark, out, "team_game"), "game_id", "team_id")


def collect_team_summaries_notebook(spark, base):
    out = work_path(spark, "notebook_log")
    C.team_summaries_notebook(spark, base).write.parquet(out)
    return C.ordered(spark.read.parquet(out), "game_id", "team_id")


def missing_game_responses(spark, base):
    return C.missing_game_responses(spark, base)


def response_status_counts(spark, base):
    return C.response_status_counts(spark, base, RESPONSE_TABLES)


def schedule_listing_conflicts(spark, base):
    return C.schedule_listing_conflicts(spark, base)


# Table maintenance -------------------------------------------------------------

def csv_round_trip_team_log(spark, base):
    return MT.csv_round_trip(spark, _log(spark, base), work_path(spark, "csv"))


def write_season_partitions(spark, base):
    return MT.season_partitions(_log(spark, base), work_path(spark, "seasons"))


def append_season_logs(spark, base):
    return MT.append_logs(_log(spark, base), C.collect_lenient(spark, base)["team_game"])


def dedupe_team_log(spark, base):
    return MT.dedupe_first_loaded(_log(spark, base))


def upsert_team_game_log(spark, base):
    return MT.upsert_log(spark, _log(spark, base), work_path(spark, "upsert"))
