"""Feature selection, scaling, class weights and the penalized logistic model.

The model minimises  sum_i w_i * logloss_i + ||beta||^2 / 2  on features
standardised with the training mean and population deviation; the intercept is
not penalised. The fit is Newton's method, which reaches the exact optimum in a
handful of passes.

Models that train on the first rows up to different ends, as in expanding-window
validation, are fitted together. Each pass multiplies a task's rows by a matrix with
one column per model, so a row is read once, however many models it trains. Tasks
form their gradients and Hessians with NumPy; executors add them up.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.operators.sums import SCHEMA as SUM_SCHEMA
from rinkcast.operators.sums import summed, vector_rows
from rinkcast.schemas import FEATURE_PRESETS

# Tasks receive these functions with the job, so executors needn't have the package.
register_pickle_by_value(sys.modules[__name__])


def select_features(columns, preset: str = "script") -> list[str]:
    """Feature names of ``preset``, in table order."""
    prefixes, suffixes = FEATURE_PRESETS[preset]
    return [c for c in columns
            if c.startswith(prefixes) and (not suffixes or c.endswith(suffixes))]


def is_complete(features) -> Column:
    """True where no feature is NULL (or NaN).

    One test for all values of an array. A condition per feature makes a method so long that the JVM never compiles it.
    Whether an array with a NULL contains NaN is unknown, unless it does.
    """
    values = F.array(*[F.col(c).cast("double") for c in features])
    return F.coalesce(~F.array_contains(values, F.lit(float("nan"))), F.lit(False))


def complete_cases(df: DataFrame, features) -> DataFrame:
    """Rows with no NULL (or NaN) among ``features``."""
    return df.filter(is_complete(features))


@dataclass
class Scaler:
    features: list[str]
    mean: np.ndarray
    scale: np.ndarray

    def to_rows(self) -> list[tuple]:
        return [(f, i + 1, float(m), float(s))
                for i, (f, m, s) in enumerate(zip(self.features, self.mean, self.scale))]


def fit_scaler(train: DataFrame, features) -> Scaler:
    """Training mean and population standard deviation per feature; 0 becomes 1."""
    features = list(features)
    rows = _training_rows(train, F.lit(0), F.lit(0), features)
    first = rows.first()
    if first is None:
        return Scaler(features, np.full(len(features), np.nan), np.ones(len(features)))
    centre = np.array(first[2])
    sums = summed(rows.mapInArrow(_moments(np.ones(1), centre), SUM_SCHEMA), 2 * (1 + 2 * len(features))).reshape(2, -1)
    mean, scale = _scaling(sums.sum(0)[None], centre)
    return Scaler(features, mean[0], scale[0])


def _training_rows(train: DataFrame, position: Column, label: Column, features: list[str]) -> DataFrame:
    values = F.array(*[F.col(c).cast("double") for c in features])
    return train.select(position.cast("double").alias("position"), label.cast("double").alias("label"), values.alias("values"))


def _scaling(sums: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations from each model's row count and sums around ``centre``."""
    n = len(centre)
    sizes = np.maximum(sums[:, :1], 1)
    means, squares = sums[:, 1:1 + n] / sizes, sums[:, 1 + n:] / sizes
    spreads = squares - means ** 2
    # What rounding leaves of a column that is constant for this model isn't a deviation.
    return means + centre, np.sqrt(np.where(spreads > 1e-12 * squares, spreads, 1.0))


def scaler_frame(spark, scaler: Scaler) -> DataFrame:
    return spark.createDataFrame(scaler.to_rows(), "feature string, list_position int, mean double, scale double")


def class_counts(train: DataFrame, label: str = "home_team_win") -> dict[int, int]:
    return {r[0]: r[1] for r in train.groupBy(label).count().collect()}


def balanced_weight(counts: dict[int, int], label: str = "home_team_win") -> Column:
    """Row weight m / (2 x count of the row's class)."""
    m = sum(counts.values())
    expr = None
    for cls, cnt in counts.items():
        w = F.lit(m / (2.0 * cnt))
        expr = F.when(F.col(label) == cls, w) if expr is None else expr.when(F.col(label) == cls, w)
    return expr


@dataclass
class LogisticModel:
    scaler: Scaler
    coef: np.ndarray
    intercept: float
    iterations: int = 0

    def terms(self) -> list[tuple[str, float]]:
        return [*zip(self.scaler.features, map(float, self.coef)), ("intercept", float(self.intercept))]

    def table_rows(self) -> list[tuple]:
        rows = [(f, i + 1, float(m), float(s), float(c)) for i, (f, m, s, c) in enumerate(
            zip(self.scaler.features, self.scaler.mean, self.scaler.scale, self.coef))]
        return rows + [("intercept", 0, 0.0, 1.0, float(self.intercept))]


class NotConverged(RuntimeError):
    """Raised when a fit stops short of the optimum."""


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, label and features of the rows of a batch."""
    position, label = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    return position, label.astype(float), batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(label), -1)


def _moments(ends: np.ndarray, centre: np.ndarray):
    """Per model and class, a task's row count and sums of the features and their squares around ``centre``."""
    def run(batches):
        total = np.zeros((len(ends), 2, 1 + 2 * len(centre)))
        for batch in batches:
            position, label, x = _matrix(batch)
            x = x - centre
            terms = np.hstack([np.ones((len(x), 1)), x, x * x])
            for c in (0, 1):
                total[:, c] += ((position < ends[:, None]) & (label == c)) @ terms
        yield vector_rows(total.ravel())
    return run


def _derivatives(ends: np.ndarray, centre: np.ndarray, spread: np.ndarray, betas: np.ndarray, weights: np.ndarray):
    """Per model, a task's weighted log loss, gradient and Hessian at its column of ``betas``."""
    p, k = betas.shape

    def run(batches):
        total = np.zeros((k, 1 + p + p * p))
        for batch in batches:
            position, y, x = _matrix(batch)
            x = np.hstack([np.ones((len(x), 1)), (x - centre) / spread])
            z, y = x @ betas, y[:, None]
            w = np.where(y == 1, weights[1], weights[0]) * (position[:, None] < ends)
            chance = 0.5 * (1.0 + np.tanh(0.5 * z))
            total[:, 0] += (w * (np.logaddexp(0.0, z) - y * z)).sum(0)
            total[:, 1:1 + p] += (w * (chance - y)).T @ x
            curve = w * chance * (1.0 - chance)
            for i in range(k):
                used = curve[:, i] > 0
                total[i, 1 + p:] += ((x[used] * curve[used, i:i + 1]).T @ x[used]).ravel()
        yield vector_rows(total.ravel())
    return run


def fit_logistic_nested(train: DataFrame, features, ends, position: str, label: str = "home_team_win",
                        balanced: bool = False, max_iter: int = 100, tol: float = 1e-10) -> list[LogisticModel | None]:
    """One model for each of ``ends``, trained on the rows whose ``position`` lies below it.

    Scaler, class weights and optimum come from those rows alone. A model whose rows
    hold a single class is undefined: None. Raises ``NotConverged`` rather than return a
    model that isn't the optimum.
    """
    features, ends = list(features), np.asarray(list(ends), dtype=float)
    rows = _training_rows(train, F.col(position), F.col(label), features)
    cores = train.sparkSession.sparkContext.defaultParallelism
    # Large tables are read in enough parts already; dealing out their features anew would only move them.
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = rows.first()
        return [None] * len(ends) if first is None else _fit(rows, features, ends, np.array(first[2]), balanced, max_iter, tol)
    finally:
        rows.unpersist()


def _fit(rows: DataFrame, features: list[str], ends: np.ndarray, centre: np.ndarray, balanced: bool,
         max_iter: int, tol: float) -> list[LogisticModel | None]:
    n, p, k = len(features), len(features) + 1, len(ends)
    # Sums around one of the rows, so that little is lost when squares are subtracted.
    sums = summed(rows.mapInArrow(_moments(ends, centre), SUM_SCHEMA), k * 2 * (1 + 2 * n)).reshape(k, 2, -1)
    counts = sums[:, :, 0]
    means, scales = _scaling(sums.sum(1), centre)
    weights = np.where(balanced, counts.sum(1) / (2 * np.maximum(counts.T, 1)), 1.0)
    live = [i for i in range(k) if counts[i].min() > 0]
    models: list[LogisticModel | None] = [None] * k
    if not live:
        return models
    # Rows are standardised once, for the largest model. Each other model's features are a linear map of these.
    widest = max(live, key=lambda i: ends[i])
    centre, spread = means[widest], scales[widest]
    maps = {}
    for i in live:
        maps[i] = np.diag(np.append(1.0, spread / scales[i]))
        maps[i][1:, 0] = (centre - means[i]) / scales[i]
    penalty = np.diag(np.append(0.0, np.ones(n)))

    def evaluate(candidates: dict[int, np.ndarray]) -> dict:
        which = list(candidates)
        betas = np.stack([maps[i].T @ candidates[i] for i in which], axis=1)
        step = _derivatives(ends[which], centre, spread, betas, weights[:, which])
        found = summed(rows.mapInArrow(step, SUM_SCHEMA), len(which) * (1 + p + p * p)).reshape(len(which), -1)
        out = {}
        for i, row in zip(which, found):
            beta, t = candidates[i], maps[i]
            out[i] = (row[0] + 0.5 * float(beta[1:] @ beta[1:]), t @ row[1:1 + p] + penalty @ beta,
                      t @ row[1 + p:].reshape(p, p) @ t.T + penalty)
        return out

    state = {i: {"beta": np.zeros(p), "passes": 0} for i in live}
    for i, (value, grad, hess) in evaluate({i: s["beta"] for i, s in state.items()}).items():
        state[i].update(value=value, grad=grad, step=np.linalg.solve(hess, grad), share=1.0)
    active = set(state)
    while active:
        candidates = {i: state[i]["beta"] - state[i]["share"] * state[i]["step"] for i in sorted(active)}
        for i, (value, grad, hess) in evaluate(candidates).items():
            s = state[i]
            if value <= s["value"] + 1e-12 * abs(s["value"]):
                moved = float(np.max(np.abs(s["share"] * s["step"])))
                s.update(beta=candidates[i], value=value, passes=s["passes"] + 1)
                if moved < tol or float(np.max(np.abs(grad))) < tol:
                    active.discard(i)
                elif s["passes"] >= max_iter:
                    raise NotConverged(f"no optimum after {max_iter} Newton steps")
                else:
                    s.update(step=np.linalg.solve(hess, grad), share=1.0)
            elif s["share"] >= 1e-6:
                s["share"] /= 2.0
            elif float(np.max(np.abs(s["step"]))) < 1e-6:
                # Rounding hides any further gain: the last accepted point is the optimum.
                active.discard(i)
            else:
                raise NotConverged("the objective doesn't fall along the Newton step")
    for i, s in state.items():
        models[i] = LogisticModel(Scaler(features, means[i], scales[i]), s["beta"][1:], float(s["beta"][0]), s["passes"])
    return models


def fit_logistic(train: DataFrame, features, label: str = "home_team_win", balanced: bool = False,
                 max_iter: int = 100, tol: float = 1e-10) -> LogisticModel:
    """The exact L2-penalised (C = 1) logistic optimum on standardised features.

    With ``balanced``, rows are weighted m / (2 x their class count). Fails when
    the rows hold a single class.
    """
    every = train.withColumn("__position", F.lit(0))
    model = fit_logistic_nested(every, features, [1], "__position", label, balanced, max_iter, tol)[0]
    if model is None:
        raise ValueError("training rows hold a single outcome class; the model is undefined")
    return model


def linear_score(features, mean, scale, coef, intercept) -> Column:
    """intercept + sum of coefficient x standardised feature, as one JVM expression that doesn't grow with the features."""
    values = F.array(*[F.col(f).cast("double") for f in features])
    terms = F.array(*[F.struct(*[F.lit(float(v)).alias(n) for n, v in (("coef", c), ("mean", m), ("scale", s))])
                      for m, s, c in zip(mean, scale, coef)])
    weighted = F.zip_with(values, terms, lambda x, t: t["coef"] * ((x - t["mean"]) / t["scale"]))
    return F.aggregate(weighted, F.lit(float(intercept)), lambda total, v: total + v)


def score(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``probability`` of a home win and ``prediction`` (1 when strictly above 0.5)."""
    z = linear_score(model.scaler.features, model.scaler.mean, model.scaler.scale,
                     model.coef, model.intercept)
    return with_prediction(df.withColumn("probability", sigmoid(z)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_by_model(df: DataFrame, models: list[LogisticModel | None], which: str) -> DataFrame:
    """Score each row with the model whose number it holds in ``which``; rows without a model are left out.

    All models' terms travel as arrays, so the expression doesn't grow with their number.
    """
    given = {i: m for i, m in enumerate(models) if m is not None}
    if not given:
        return with_prediction(df.limit(0).withColumn("probability", F.lit(None).cast("double")))
    features = next(iter(given.values())).scaler.features
    terms = F.create_map(*[c for i, m in given.items() for c in (F.lit(i), F.array(*[F.lit(float(v)) for v in np.append(
        m.coef / m.scaler.scale, m.intercept - (m.coef / m.scaler.scale) @ m.scaler.mean)]))])
    scored = df.filter(F.col(which).isin(list(given))).withColumn("__terms", F.element_at(terms, F.col(which)))
    values = F.array(*[F.col(f).cast("double") for f in features], F.lit(1.0))
    z = F.aggregate(F.zip_with(values, "__terms", lambda x, b: x * b), F.lit(0.0), lambda total, v: total + v)
    return with_prediction(scored.withColumn("probability", sigmoid(z)).drop("__terms"))


def with_prediction(df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


def model_from_rows(rows) -> LogisticModel:
    """Rebuild a model from stored (term, list_position, mean, scale, coefficient) rows."""
    terms = sorted((r for r in rows if r["term"] != "intercept"), key=lambda r: r["list_position"])
    intercept = next(r["coefficient"] for r in rows if r["term"] == "intercept")
    scaler = Scaler([r["term"] for r in terms], np.array([r["mean"] for r in terms]),
                    np.array([r["scale"] for r in terms]))
    return LogisticModel(scaler, np.array([r["coefficient"] for r in terms]), float(intercept))
