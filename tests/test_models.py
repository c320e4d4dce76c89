import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulkit import jobs
from haulkit.plans import features as FT
from haulkit.plans import modelling as MO
from haulkit.sources.tables import MineTables


def _mean_rmse(spark, sf001, preds):
    rows = FT.with_random_split(FT.training_rows(MineTables(spark, sf001)))
    mean = rows.filter(F.col("split") == "train").agg(F.avg("passes")).first()[0]
    pdf = preds.toPandas()
    assert pdf["prediction"].notna().all()
    rmse = math.sqrt(((pdf["rounded"] - pdf["passes"]) ** 2).mean())
    base = math.sqrt(((mean - pdf["passes"]) ** 2).mean())
    return rmse, base, pdf


@pytest.mark.parametrize("name", ["fit_linear", "fit_tree", "fit_forest", "fit_linear_svr", "fit_mlp",
                                  "fit_lstm"])
def test_fit_beats_mean_predictor(spark, sf001, name):
    preds = getattr(jobs, name)(spark, sf001)
    assert preds.columns == ["cycle_id", "passes", "prediction", "rounded"]
    rmse, base, pdf = _mean_rmse(spark, sf001, preds)
    test_ids = set(FT.with_random_split(FT.training_rows(MineTables(spark, sf001)))
                   .filter(F.col("split") == "test").toPandas()["cycle_id"])
    assert set(pdf["cycle_id"]) == test_ids
    assert rmse <= base


def test_same_seed_same_predictions(spark, sf001):
    a = jobs.fit_linear_svr(spark, sf001).orderBy("cycle_id").toPandas()
    b = jobs.fit_linear_svr(spark, sf001).orderBy("cycle_id").toPandas()
    assert np.allclose(a["prediction"], b["prediction"], rtol=0, atol=1e-12)


def test_boosted_trees_learn(spark, sf001):
    preds = jobs.fit_boosted(spark, sf001)
    rmse, base, _ = _mean_rmse(spark, sf001, preds)
    assert rmse <= base


def _made_up(spark, n=900):
    rng = np.random.default_rng(3)
    x = rng.random((n, 3))
    y = np.rint(4 * x[:, 0] - 2 * x[:, 1] + 3 + rng.standard_t(3, n) / 2)
    rows = [(i, float(b), *map(float, a), a.tolist(), i % 3) for i, (a, b) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(rows, "key long, label double, a double, b double, c double, features array<double>, fold int")


def test_grid_search_laws(spark, sf001):
    rows = MO.grid_search(MineTables(spark, sf001), trees=(2, 4), depths=(2, 3)).collect()
    assert len(rows) == 8 and sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: r.mean_r2)
    assert best.best and best.mean_r2 <= 1
    assert len({r.mean_r2 for r in rows}) == 8  # every setting gives another model


def test_ols_matches_least_squares(spark, sf001):
    got = {r.term: r for r in jobs.ols_summary(spark, sf001).collect()}
    rows = FT.training_rows(MineTables(spark, sf001)).dropna(subset=[*FT.FEATURES, "passes"]).toPandas()
    cats = sorted(rows["loader_name"].dropna().unique())
    x = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in FT.FEATURES]
                        + [(rows["loader_name"] == c).astype(float) for c in cats])
    names = ["intercept", *FT.FEATURES, *[f"loader_{c}" for c in cats]]
    kept = [i for i, n in enumerate(names) if not got[n].dropped]
    assert np.linalg.matrix_rank(x[:, kept]) == len(kept)
    assert np.linalg.matrix_rank(x) == len(kept)
    beta, *_ = np.linalg.lstsq(x[:, kept], rows["passes"].astype(float), rcond=None)
    for b, i in zip(beta, kept):
        assert math.isclose(got[names[i]].coefficient, b, rel_tol=1e-6, abs_tol=1e-6)
    resid = rows["passes"] - x[:, kept] @ beta
    r2 = 1 - (resid ** 2).sum() / ((rows["passes"] - rows["passes"].mean()) ** 2).sum()
    assert math.isclose(next(iter(got.values())).r2, r2, rel_tol=1e-6)
    dof = len(rows) - len(kept)
    cov = (resid ** 2).sum() / dof * np.linalg.inv(x[:, kept].T @ x[:, kept])
    for se, i in zip(np.sqrt(np.diag(cov)), kept):
        assert math.isclose(got[names[i]].std_error, se, rel_tol=1e-4)


def test_score_batch_equals_fit_on_test_rows(spark, sf001):
    fit = jobs.fit_linear(spark, sf001).toPandas().set_index("cycle_id")
    scored = jobs.score_batch(spark, sf001).toPandas().set_index("cycle_id")
    assert scored["prediction"].notna().all()
    joined = fit.join(scored, rsuffix="_s", how="inner")
    assert len(joined) == len(fit)
    assert np.allclose(joined["prediction"], joined["prediction_s"], atol=1e-9)


def test_validate_saved_model_laws(spark, sf001):
    r = jobs.validate_saved_model(spark, sf001).first()
    assert r.scored and r.passed and r.n > 0
    assert math.isclose(r.rmse ** 2, r.mse, rel_tol=1e-12) and r.rmse >= r.mae


def test_tree_importance_laws(spark, sf001):
    rows = jobs.tree_importance(spark, sf001).collect()
    assert len(rows) == len(MO.FOREST_FEATURES)
    assert all(0 <= r.importance <= 1 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


def test_learning_curve_laws(spark, sf001):
    rows = jobs.learning_curve(spark, sf001).collect()
    assert [r.epoch for r in rows] == list(range(1, 51))
    for r in rows:
        assert r.train_loss >= 0 and r.val_loss >= 0
        assert math.isclose(r.train_rmse ** 2, r.train_loss, rel_tol=1e-9)
        assert math.isclose(r.val_rmse ** 2, r.val_loss, rel_tol=1e-9)


def test_gradient_importance_laws(spark, sf001):
    rows = jobs.gradient_importance(spark, sf001).collect()
    assert len(rows) == len(MO.MLP_FEATURES)
    assert all(r.importance >= 0 for r in rows)
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


def test_compared_models_train_at_the_same_time(spark):
    every = threading.Barrier(3)

    def fit():
        every.wait(60)  # passes once all have begun
        return spark.range(1)

    assert list(MO.side_by_side(spark, dict.fromkeys("abc", fit))) == ["a", "b", "c"]
