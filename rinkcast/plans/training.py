"""Chronological training and evaluation of the win-probability model.

Two presets exist. 'script': 74 features (both sides' rolling means, the two
row-number columns and the 24 differences), class-balanced weights, at least
30 complete games, baseline and expanding-window cross-validation. 'notebook':
the 48 rolling means only, unweighted, no minimum, with a confusion matrix.

The complete rows are stored once in the shared checkpoint folder. That cuts the
long feature lineage, so a lost executor recomputes from stored rows instead of from
the raw log. Positions are found for the games' ids alone. The ids at the ends of the
training and test blocks then tell which block a row is in, so features are never shuffled
or stored again. The holdout model and those of all
folds are fitted together, each on the rows before its own end.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkcast.operators import metrics as M
from rinkcast.operators.model import (
    LogisticModel,
    complete_cases,
    fit_logistic_nested,
    is_complete,
    score,
    score_by_model,
    select_features,
)
from rinkcast.operators.ordering import chronological_split, fold_plan, row_index, train_rows
from rinkcast.operators.pairing import label_home_win
from rinkcast.schemas import BALANCED, MIN_TRAIN_ROWS
from rinkcast.session import batches_by_rows, stash

LABEL = "home_team_win"


class NotEnoughGames(ValueError):
    """Raised when too few complete games remain to train."""


@dataclass
class Prepared:
    preset: str
    features: list[str]
    stored: DataFrame        # game_id, label, and features where the preparation kept them
    games: DataFrame         # game_id, label, row_index, split (stored)
    n: int
    m: int
    first: dict[int, str]    # the game at the start of each block, by its position

    @property
    def rows(self) -> DataFrame:
        """All rows with their position and split."""
        if self.stored.columns == ["game_id", LABEL]:
            return self.games
        return self.games.join(self.stored.drop(LABEL), "game_id")

    @property
    def train(self) -> DataFrame:
        return self.stored.filter(~self.reached(self.m))

    @property
    def test(self) -> DataFrame:
        return self.stored.filter(self.reached(self.m))

    def reached(self, position: int) -> Column:
        """Whether a row stands at the start of the block at ``position``, or later."""
        return F.col("game_id") >= F.lit(self.first[position]) if position in self.first else F.lit(False)

    def fit(self, ends) -> list[LogisticModel | None]:
        """One model per block start in ``ends``, from the rows before it."""
        starts = sorted(set(ends))
        block = sum((self.reached(p).cast("int") for p in starts), F.lit(0))
        return fit_logistic_nested(self.train.withColumn("block", block), self.features, [starts.index(e) + 1 for e in ends],
                                   "block", LABEL, BALANCED[self.preset])


def complete_rows(model_data: DataFrame, preset: str) -> tuple[DataFrame, list[str]]:
    """Labelled rows of ``model_data`` with every feature of ``preset`` present."""
    features = select_features(model_data.columns, preset)
    labelled = label_home_win(model_data)
    return complete_cases(labelled, features).select("game_id", LABEL, *features), features


def prepare(model_data: DataFrame, preset: str = "script", enforce_minimum: bool = True) -> Prepared:
    """Complete rows, stored once, with their chronological position and train/test split.

    ``model_data`` has one row per game.
    """
    rows, features = complete_rows(model_data, preset)
    # Store the complete rows first: sampling the index boundaries, counting
    # and numbering then all read the same stored rows.
    with batches_by_rows(rows.sparkSession):
        stored = stash(rows, "complete_rows")
    return _split(stored, preset, features, enforce_minimum)


def prepare_games(model_data: DataFrame, *presets: str) -> list[Prepared]:
    """As ``prepare`` for each preset, but the rows hold no features, just game, label, position and split.

    The matchup rows are computed once for all presets, and only a few bytes of each are stored.
    """
    features = {p: select_features(model_data.columns, p) for p in presets}
    complete = [is_complete(f).alias(f"complete_{p}") for p, f in features.items()]
    with batches_by_rows(model_data.sparkSession):
        games = stash(label_home_win(model_data).select("game_id", LABEL, *complete), "complete_games")
    return [_split(games.filter(f"complete_{p}").select("game_id", LABEL), p, f) for p, f in features.items()]


def _split(rows: DataFrame, preset: str, features: list[str], enforce_minimum: bool = True) -> Prepared:
    indexed = stash(row_index(rows.select("game_id", LABEL), ["game_id"]), "indexed_games")
    n = indexed.count()
    minimum = MIN_TRAIN_ROWS[preset]
    if enforce_minimum and n < minimum:
        raise NotEnoughGames(
            f"only {n} complete games for preset '{preset}'; at least {minimum} are needed")
    m = train_rows(n)
    # A handful of positions: where the test rows begin, and where each fold's do.
    starts = {m, *(start for _, start, _ in fold_plan(m))}
    first = {r["row_index"]: r["game_id"] for r in indexed.filter(F.col("row_index").isin(starts)).collect()}
    return Prepared(preset, features, rows, chronological_split(indexed, n), n, m, first)


def fit_prepared(prepared: Prepared, ends=()) -> LogisticModel | list[LogisticModel | None]:
    """The holdout model, from all training rows; with ``ends``, also one from the rows before each fold start in it."""
    models = prepared.fit([*ends, prepared.m])
    if models[-1] is None:
        raise ValueError("training rows hold a single outcome class; the model is undefined")
    return models if ends else models[-1]


def fold_aucs(spark: SparkSession, prepared: Prepared, models: list[LogisticModel | None] | None = None) -> DataFrame:
    """One row per expanding fold: scaler, weights and model refitted on its training rows, and its test AUC.

    Each row is the test row of one fold at most, so the folds are scored in one pass. A
    fold whose training or test rows hold one class has a NULL AUC.
    """
    plan = fold_plan(prepared.m)
    if models is None:
        models = prepared.fit([start for _, start, _ in plan])
    fold = None
    for f, start, end in plan:
        inside = prepared.reached(start) & ~prepared.reached(end)
        fold = F.when(inside, f) if fold is None else fold.when(inside, f)
    tests = narrow_scores(score_by_model(prepared.train.withColumn("fold", fold), models[:len(plan)], "fold"), ["fold"])
    aucs = {r["fold"]: r["roc_auc"] for r in M.roc_auc(tests, by="fold").collect()}
    return spark.createDataFrame([(f, start, end - start, aucs.get(f)) for f, start, end in plan],
                                 "fold int, train_rows bigint, test_rows bigint, roc_auc double")


def narrow_scores(scored: DataFrame, keys=()) -> DataFrame:
    """Store just the scores, so the metric jobs that follow read a narrow table."""
    return stash(scored.select(*keys, "game_id", LABEL, "probability", "prediction"), "scores")


def coefficient_table(spark: SparkSession, model: LogisticModel, top: int | None = None) -> DataFrame:
    """Features with coefficient and magnitude, largest magnitude first, ties by name."""
    rows = [(f, c) for f, c in model.terms() if f != "intercept"]
    df = spark.createDataFrame(rows, "feature string, coefficient double").withColumn(
        "abs_coefficient", F.abs("coefficient"))
    # One row per feature: a small driver-built table, so a global window is fine.
    ranked = df.withColumn("coef_rank", F.row_number().over(
        Window.orderBy(F.desc("abs_coefficient"), F.asc("feature"))).cast("int"))
    if top is not None:
        ranked = ranked.filter(F.col("coef_rank") <= top)
    return ranked


def model_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """The stored form of a fitted model: scaler and coefficients, one row per term."""
    return spark.createDataFrame(
        model.table_rows(), "term string, list_position int, mean double, scale double, coefficient double")


@dataclass
class Evaluation:
    prepared: Prepared
    model: LogisticModel
    metrics: DataFrame
    scored_test: DataFrame
    extras: dict = field(default_factory=dict)


def evaluate(spark: SparkSession, model_data: DataFrame, preset: str = "script",
             output: str | None = None) -> Evaluation:
    """Train on the earliest 80% of complete games and measure the rest.

    With ``output``, writes the model table, the ranked coefficients and the
    classification report under that folder.
    """
    prepared = prepare(model_data, preset)
    if preset == "script":
        *fold_models, model = fit_prepared(prepared, [start for _, start, _ in fold_plan(prepared.m)])
    else:
        model = fit_prepared(prepared)
    scored = narrow_scores(score(prepared.test, model))
    acc = M.accuracy(scored).first()
    auc = M.roc_auc(scored).first()
    values = [("features", float(len(prepared.features))), ("train_rows", float(prepared.m)),
              ("test_rows", float(prepared.n - prepared.m)), ("accuracy", acc["accuracy"]),
              ("roc_auc", auc["roc_auc"])]
    extras = {}
    if preset == "script":
        base = M.prior_baseline(spark, prepared.games).first()
        cv = M.cv_summary(fold_aucs(spark, prepared, fold_models)).first()
        values += [("baseline_accuracy", base["accuracy"]), ("cv_auc_mean", cv["cv_auc_mean"]),
                   ("cv_auc_std", cv["cv_auc_std"])]
        extras["coefficients"] = coefficient_table(spark, model)
    else:
        for r in M.confusion_matrix(scored).collect():
            name = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}[(r["actual"], r["predicted"])]
            values.append((name, float(r["games"])))
        extras["coefficients"] = coefficient_table(spark, model, top=25)
    extras["report"] = M.classification_report(scored)
    extras["model"] = model_table(spark, model)
    metrics = spark.createDataFrame(values, "metric string, value double")
    if output:
        base_path = output.rstrip("/")
        extras["model"].write.mode("overwrite").parquet(f"{base_path}/model")
        extras["coefficients"].write.mode("overwrite").parquet(f"{base_path}/coefficients")
        extras["report"].write.mode("overwrite").parquet(f"{base_path}/classification_report")
    return Evaluation(prepared, model, metrics, scored, extras)
