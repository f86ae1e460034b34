import numpy as np
import pytest
from rinkcast.operators.model import balanced_weight, class_counts, fit_logistic, fit_logistic_nested, fit_scaler, score, score_by_model


def _frame(spark, x, y):
    cols = [f"f{j}" for j in range(x.shape[1])]
    rows = [tuple(map(float, xi)) + (int(yi),) for xi, yi in zip(x, y)]
    schema = ", ".join(f"{c} double" for c in cols) + ", home_team_win int"
    return spark.createDataFrame(rows, schema), cols


def _numpy_fit(x, y, w):
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    xs = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    b = np.zeros(xs.shape[1])
    pen = np.eye(len(b))
    pen[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xs @ b))
        g = xs.T @ (w * (p - y)) + pen @ b
        h = (xs * (w * p * (1 - p))[:, None]).T @ xs + pen
        d = np.linalg.solve(h, g)
        b -= d
        if np.abs(d).max() < 1e-14:
            break
    return b


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    s = fit_scaler(df, ["a", "b"])
    assert s.mean.tolist() == [2.0, 5.0]
    assert s.scale[0] == pytest.approx(np.sqrt(2 / 3)) and s.scale[1] == 1.0


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (0,)], "home_team_win int")
    w = df.withColumn("w", balanced_weight(class_counts(df))).collect()
    assert sorted({(r[0], round(r[1], 12)) for r in w}) == [(0, 2.0), (1, round(2 / 3, 12))]


@pytest.mark.parametrize("balanced", [True, False])
def test_fit_matches_newton_in_numpy(spark, balanced):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5))
    x[:, 4] = 1.0  # a constant column
    x = np.hstack([x, x[:, :1] - x[:, 1:2]])  # an exact combination of two others
    y = (x[:, 0] + 0.5 * rng.normal(size=400) > 0.3).astype(int)
    df, cols = _frame(spark, x, y)
    model = fit_logistic(df, cols, balanced=balanced)
    m, c1 = len(y), y.sum()
    w = np.where(y == 1, m / (2 * c1), m / (2 * (m - c1))) if balanced else np.ones(m)
    b = _numpy_fit(x, y.astype(float), w)
    assert np.abs(model.coef - b[1:]).max() < 1e-8 and abs(model.intercept - b[0]) < 1e-8
    assert model.coef[4] == pytest.approx(0.0, abs=1e-12)


def test_single_class_fails(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "f0 double, home_team_win int")
    with pytest.raises(ValueError):
        fit_logistic(df, ["f0"])


def test_scores_are_subset_stable(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(100, 2))
    y = (x[:, 0] > 0).astype(int)
    df, cols = _frame(spark, x, y)
    model = fit_logistic(df, cols)
    full = {round(r["f0"], 12): r["probability"] for r in score(df, model).collect()}
    part = {round(r["f0"], 12): r["probability"] for r in score(df.limit(10), model).collect()}
    assert all(full[k] == v for k, v in part.items())


def _scored(spark):
    rows = list(zip([0, 0, 1, 1, 1, 0], [0.1, 0.4, 0.4, 0.8, 0.5, 0.7]))
    df = spark.createDataFrame(rows, "home_team_win int, probability double")
    from rinkcast.operators.model import with_prediction
    return with_prediction(df)


@pytest.mark.parametrize("balanced", [True, False])
def test_models_fitted_together_match_newton_in_numpy(spark, balanced):
    """Each model uses the rows before its own end; one column is constant at first, one always."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 4)) * [1, 50, 1, 1] + [0, 3000, 0, 0]
    x[:, 3], x[:150, 2] = 1.0, 5.0
    y = (x[:, 0] + rng.normal(size=400) > 0.2).astype(int)
    y[:20] = 1
    cols, ends = [f"f{j}" for j in range(4)], [20, 150, 400, 275]
    rows = [(*map(float, xi), int(yi), i) for i, (xi, yi) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", home_team_win int, place int").repartition(7)
    models = fit_logistic_nested(df, cols, ends, "place", balanced=balanced)
    assert models[0] is None
    scored = score_by_model(df.withColumn("m", df["place"] % 4), models, "m").collect()
    assert len(scored) == 300
    for i, end in list(enumerate(ends))[1:]:
        ones = y[:end].sum()
        w = np.where(y[:end] == 1, end / (2 * ones), end / (2 * (end - ones))) if balanced else np.ones(end)
        b = _numpy_fit(x[:end], y[:end].astype(float), w)
        assert np.abs(models[i].coef - b[1:]).max() < 1e-8 and abs(models[i].intercept - b[0]) < 1e-8
        sd = x[:end].std(0)
        z = b[0] + (x - x[:end].mean(0)) / np.where(sd == 0, 1, sd) @ b[1:]
        mine = {r["place"]: r["probability"] for r in scored if r["m"] == i}
        assert all(mine[j] == pytest.approx(1 / (1 + np.exp(-z[j])), abs=1e-9) for j in range(i, 400, 4))


def test_fit_that_stops_short_of_the_optimum_fails(spark):
    from rinkcast.operators.model import NotConverged, fit_logistic

    rows = [(float(i % 7), float(i % 5), int(i % 3 == 0)) for i in range(60)]
    with pytest.raises(NotConverged):
        fit_logistic(spark.createDataFrame(rows, "a double, b double, home_team_win int"), ["a", "b"], max_iter=1)


def test_games_of_all_presets_are_stored_without_features(spark, sf001):
    from rinkcast.plans import features as FE
    from rinkcast.plans import training as TR
    data = FE.build_model_data(spark.read.parquet(f"{sf001}/team_game_log.parquet"))
    script, notebook = TR.prepare_games(data, "script", "notebook")
    assert script.rows.columns == notebook.rows.columns == ["game_id", "home_team_win", "row_index", "split"]
    wide = TR.prepare(data, "script")
    assert (script.n, script.m, script.features) == (wide.n, wide.m, wide.features)
    assert wide.rows.select(*script.rows.columns).exceptAll(script.rows).isEmpty()


def test_features_are_not_shuffled_to_split_games(spark, sf001):
    """Only ids and labels are sorted; the blocks still hold the rows that their positions say."""
    from rinkcast.plans import features as FE
    from rinkcast.plans import training as TR
    p = TR.prepare(FE.build_model_data(spark.read.parquet(f"{sf001}/team_game_log.parquet")), "script")
    for block, split in ((p.train, "train"), (p.test, "test")):
        assert "Exchange" not in block._jdf.queryExecution().executedPlan().toString()
        expected = p.games.filter(f"split = '{split}'").select("game_id")
        assert block.count() == expected.count() > 0 and block.select("game_id").exceptAll(expected).isEmpty()
