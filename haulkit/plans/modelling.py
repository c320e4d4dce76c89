"""Pass-count models: fitting, comparison, tuning, scoring and validation.

The linear model is an MLlib estimator inside a ``Pipeline`` whose
``VectorAssembler`` stores the model's own feature order, so a saved model
selects its inputs by name whatever other columns a table has.  Trees, forests and
boosted trees come from ``haulkit.operators.boosting``, networks from
``haulkit.operators.neural`` and the epsilon-insensitive linear model from
``haulkit.operators.support_vector``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from haulkit.functions.measures import round_to_long
from haulkit.functions.timestamps import site_local_time
from haulkit.operators import features as FE
from haulkit.operators import neural as NN
from haulkit.operators.boosting import BoostedTrees, Setting, boost, fit_forest as grow_forest
from haulkit.operators.regression import centred_gram, ols_from_centred
from haulkit.operators.support_vector import fit_insensitive, linear
from haulkit.plans.features import (FEATURES, LINEAR_FEATURES, LOADER_COLUMNS, SPLIT_SEED,
                                    training_rows, with_loader_indicators, with_ordered_split,
                                    with_random_split)
from haulkit.session import new_work_dir, shared_root, stored
from haulkit.sources.tables import MineTables

SEED = 42

TREE_FEATURES = ("block_tonnes", "bucket_capacity", "truck_capacity", "block_density",
                 "load_seconds") + LOADER_COLUMNS
FOREST_FEATURES = ("bucket_volume", "bucket_capacity", "truck_capacity", "block_density",
                   "load_seconds", "queue_length", "shift_start_hour", "block_elevation") + LOADER_COLUMNS
BOOSTED_FEATURES = ("block_tonnes", "bucket_volume", "truck_capacity", "block_density", "load_seconds",
                    "queue_length", "shift_start_hour", "block_elevation") + LOADER_COLUMNS
SVR_FEATURES = FOREST_FEATURES
MLP_FEATURES = ("block_tonnes", "bucket_capacity", "truck_capacity", "block_density", "load_seconds",
                "queue_length", "block_elevation") + LOADER_COLUMNS
LSTM_FEATURES = ("bucket_volume", "truck_capacity", "block_density", "load_seconds",
                 "block_elevation") + LOADER_COLUMNS


def model_rows(t: MineTables, test_share: float = 0.2) -> DataFrame:
    """Training rows with loader indicators and the repeatable random split."""
    return with_random_split(with_loader_indicators(training_rows(t)), test_share, SPLIT_SEED)


def _zero_filled(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({f"_in_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})


def _pipeline(cols, estimator) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=[f"_in_{c}" for c in cols], outputCol="features"),
                            estimator])


def _predictions(scored: DataFrame) -> DataFrame:
    return scored.select("cycle_id", F.col("passes").cast("int"), F.col("prediction").cast("double"),
                         round_to_long("prediction").alias("rounded"))


def linear_estimator():
    return LinearRegression(featuresCol="features", labelCol="passes", regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, standardization=False,
                            solver="normal")


def linear_model(rows: DataFrame) -> PipelineModel:
    return _pipeline(LINEAR_FEATURES, linear_estimator()).fit(_zero_filled(rows, LINEAR_FEATURES))


def fit_linear(t: MineTables) -> DataFrame:
    rows = stored(model_rows(t), "model-rows")
    model = linear_model(rows.filter("split = 'train'"))
    return _predictions(model.transform(_zero_filled(rows.filter("split = 'test'"), LINEAR_FEATURES)))


def tree_model(rows: DataFrame, max_depth: int = 7) -> BoostedTrees:
    return grow_forest(_keyed(rows, TREE_FEATURES), _inputs(TREE_FEATURES), trees=1, max_depth=max_depth, bootstrap=False,
                       seed=SEED)


def forest_model(rows: DataFrame, trees: int = 50, max_depth: int = 15) -> BoostedTrees:
    return grow_forest(_keyed(rows, FOREST_FEATURES), _inputs(FOREST_FEATURES), trees=trees, max_depth=max_depth, seed=SEED)


def _inputs(cols) -> list[str]:
    return [f"_in_{c}" for c in cols]


def _keyed(rows: DataFrame, cols) -> DataFrame:
    return _zero_filled(rows, cols).select(F.col("cycle_id").alias("key"), F.col("passes").alias("label"), *_inputs(cols))


def fit_tree(t: MineTables, max_depth: int = 7) -> DataFrame:
    rows = stored(model_rows(t), "model-rows")
    model = tree_model(rows.filter("split = 'train'"), max_depth)
    return _predictions(model.predict(_zero_filled(rows.filter("split = 'test'"), TREE_FEATURES)))


def fit_forest(t: MineTables) -> DataFrame:
    rows = stored(model_rows(t), "model-rows")
    model = forest_model(rows.filter("split = 'train'"))
    return _predictions(model.predict(_zero_filled(rows.filter("split = 'test'"), FOREST_FEATURES)))


def boosting_rows(rows: DataFrame, fold="0") -> DataFrame:
    """Training rows in the form that boosting takes; the whole table is one fold unless ``fold`` says otherwise."""
    return _zero_filled(rows, BOOSTED_FEATURES).select(
        F.col("cycle_id").alias("key"), F.expr(fold).cast("int").alias("fold"), F.col("passes").alias("label"),
        *[f"_in_{c}" for c in BOOSTED_FEATURES])


BOOSTED_INPUTS = _inputs(BOOSTED_FEATURES)


def fit_boosted(t: MineTables, trees: int = 300) -> DataFrame:
    rows = stored(model_rows(t), "model-rows")
    (model,), _ = boost(boosting_rows(rows.filter("split = 'train'")), BOOSTED_INPUTS, [Setting()], trees=trees, seed=SEED)
    return _predictions(model.predict(_zero_filled(rows.filter("split = 'test'"), BOOSTED_FEATURES)))


def tree_importance(t: MineTables, top_k: int = 40) -> DataFrame:
    """Impurity importance of the fitted forest's inputs, ranked, top ``top_k``."""
    imp = forest_model(model_rows(t).filter("split = 'train'")).importances()
    spark = t.spark
    ranked = sorted(zip(FOREST_FEATURES, imp), key=lambda p: (-p[1], p[0]))[:top_k]
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def ols_summary(t: MineTables) -> DataFrame:
    """OLS of passes on every feature and loader indicator, collinear terms dropped."""
    rows = training_rows(t)
    cats = FE.fit_categories(rows, "loader_name").labels
    complete = rows.dropna(subset=[*FEATURES, "passes"])
    design = complete.withColumns(FE.indicator_columns("loader_name", cats, "loader_"))
    names = [*FEATURES, *[f"loader_{c}" for c in cats]]
    n, means, c = centred_gram(design, names, "passes")
    terms, r2 = ols_from_centred(n, means, c, names)
    out = [(d["term"], d["dropped"], d["coefficient"], d["std_error"], d["t_value"], d["p_value"], r2)
           for d in terms]
    return t.spark.createDataFrame(out, "term string, dropped boolean, coefficient double, "
                                        "std_error double, t_value double, p_value double, r2 double")


# ---------------------------------------------------------------------------
# Saved linear model: fit, save, load back from storage, score.

def save_linear_model(t: MineTables) -> str:
    train = _zero_filled(model_rows(t).filter("split = 'train'"), LINEAR_FEATURES)
    train = stored(train.select("passes", *_inputs(LINEAR_FEATURES)), "model-rows")  # fitting reads them several times
    model = _pipeline(LINEAR_FEATURES, linear_estimator()).fit(train)
    path = f"{new_work_dir(t.spark, 'models')}/linear_passes"
    model.write().overwrite().save(path)
    return path


def score_with_saved(rows: DataFrame, path: str) -> DataFrame:
    """Score rows with a saved pipeline, picking inputs by its stored feature order."""
    model = PipelineModel.load(path)
    cols = [c[len("_in_"):] for c in model.stages[0].getInputCols()]
    return model.transform(_zero_filled(rows, cols))


def score_batch(t: MineTables) -> DataFrame:
    path = save_linear_model(t)
    scored = score_with_saved(model_rows(t), path)
    return scored.select("cycle_id", F.col("prediction").cast("double"),
                         round_to_long("prediction").alias("rounded"))


def validate_saved_model(t: MineTables, max_rmse: float | None = None) -> DataFrame:
    """Reload the saved linear model, score the held-out rows, report errors and a verdict."""
    path = save_linear_model(t)
    test = model_rows(t).filter(F.col("split") == "test")
    scored = score_with_saved(test, path).withColumn("rounded", round_to_long("prediction"))
    err = (F.col("rounded") - F.col("passes")).cast("double")
    m = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                   F.avg(F.abs(err)).alias("mae"), F.count_if(F.col("prediction").isNull()).alias("_missing"))
    out = m.select("n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                   (F.col("_missing") == 0).alias("scored"))
    ok = F.col("scored") if max_rmse is None else (F.col("scored") & (F.col("rmse") <= F.lit(max_rmse)))
    return out.withColumn("passed", ok)


# ---------------------------------------------------------------------------
# Tuning.

GRID_TREES = (100, 200, 300)
GRID_DEPTHS = (10, 15, 20)
GRID_RATE = 0.01
GRID_L2 = (1.5, 2.0)


def grid_search(t: MineTables, trees=GRID_TREES, depths=GRID_DEPTHS) -> DataFrame:
    """2-fold cross-validated R squared for 18 boosted-tree settings; the best is refitted and saved.

    Boosting adds trees one at a time and no tree depends on how many follow,
    so the longest fit of each depth, penalty and fold is also scored at the
    smaller numbers of trees.  All fits grow together, a tree each per round.
    """
    rows = with_random_split(with_loader_indicators(training_rows(t)), 0.1, SPLIT_SEED).filter("split = 'train'")
    train = stored(rows.withColumn("fold", FE.hash_fraction("cycle_id", SPLIT_SEED + 1) % 2), "model-rows")
    fits = [Setting(depth, l2, fold) for depth in depths for l2 in GRID_L2 for fold in (0, 1)]
    _, scores = boost(boosting_rows(train, "fold"), BOOSTED_INPUTS, fits, trees=max(trees), rate=GRID_RATE,
                      seed=SEED, score_after=trees)
    listed = [(n, d, l2) for n in trees for d in depths for l2 in GRID_L2]
    means = [float(np.mean([score for fit, score in zip(fits, scores[n], strict=True) if fit[:2] == (d, l2)]))
             for n, d, l2 in listed]
    best = max(range(len(listed)), key=lambda i: (means[i], -i))
    n, depth, l2 = listed[best]
    (final,), _ = boost(boosting_rows(train), BOOSTED_INPUTS, [Setting(depth, l2)], trees=n, rate=GRID_RATE, seed=SEED)
    final.save(t.spark, f"{new_work_dir(t.spark, 'models')}/boosted_best")
    out = [(n, d, GRID_RATE, l2, means[i], i == best) for i, (n, d, l2) in enumerate(listed)]
    return t.spark.createDataFrame(out, "trees int, max_depth int, learning_rate double, "
                                        "l2_penalty double, mean_r2 double, best boolean")


def backtest_pass_model(t: MineTables) -> DataFrame:
    """Errors of the linear model on each month's loads, fitted anew on all earlier months."""
    month = F.trunc(site_local_time("load_start").cast("date"), "month")
    rows = stored(_zero_filled(with_loader_indicators(training_rows(t)), LINEAR_FEATURES)
                  .filter("load_start is not null").withColumn("month", month), "model-rows")
    months = rows.groupBy("month").agg(F.count("*").alias("n"), F.sum("passes").alias("total")).orderBy("month").collect()
    parts, seen, total = [], 0, 0
    for m in months:  # as many as the table spans
        if seen:
            model = _pipeline(LINEAR_FEATURES, linear_estimator()).fit(rows.filter(F.col("month") < m.month))
            parts.append(model.transform(rows.filter(F.col("month") == m.month)).select(
                "month", F.lit(seen).cast("long").alias("train_rows"), (F.col("prediction") - F.col("passes")).alias("error"),
                (F.lit(total / seen) - F.col("passes")).alias("baseline")))
        seen, total = seen + m.n, total + m.total
    if not parts:
        return t.spark.createDataFrame([], "month date, train_rows long, test_rows long, rmse double, mae double, "
                                           "baseline_rmse double")
    return reduce(DataFrame.unionByName, parts).groupBy("month", "train_rows").agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("baseline") ** 2)).alias("baseline_rmse"))


# ---------------------------------------------------------------------------
# Networks and the linear support-vector regressor.

def scaled_rows(t: MineTables, cols, split: str = "random") -> DataFrame:
    """Rows with min-max scaled inputs (bounds over all training rows), nulls as 0."""
    rows = with_loader_indicators(training_rows(t))
    rows = with_random_split(rows, 0.2, SPLIT_SEED) if split == "random" else with_ordered_split(rows)
    rows = stored(rows, "split-rows")
    bounds = FE.fit_min_max(rows, FEATURES)
    scaled = rows.withColumns({c: FE.scale_min_max(c, bounds[c]) for c in FEATURES})
    return scaled.withColumn("features", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                                                   for c in cols])) \
        .withColumn("label", F.col("passes").cast("double"))


def mlp_spec(name: str = "mlp", hidden=(10, 20, 10), epochs: int = 50, batch_size: int = 5,
             optimizer: str = "adam", train_fold=None) -> NN.ModelSpec:
    return NN.ModelSpec(name=name, kind="mlp", n_inputs=len(MLP_FEATURES), hidden=hidden, epochs=epochs,
                        batch_size=batch_size, optimizer=optimizer, learning_rate=0.001,
                        train_fold=train_fold, seed=SEED)


def _train_and_test(t: MineTables, cols, spec: NN.ModelSpec) -> DataFrame:
    rows = scaled_rows(t, cols)
    shared_root(t.spark)
    data = rows.withColumn("fold", F.when(F.col("split") == "train", 0).otherwise(1))
    trainer = NN.ParallelTrainer(data, [spec], eval_fold=1, seed=SEED)
    theta = trainer.fit()[spec.name]
    scored = NN.predict(rows.filter(F.col("split") == "test").select("cycle_id", "passes", "features"),
                        spec, theta)
    return _predictions(scored)


def support_vector_weights(rows: DataFrame) -> np.ndarray:
    """Weights of the epsilon-insensitive model for scaled rows."""
    return fit_insensitive(_zero_filled(rows, SVR_FEATURES), _inputs(SVR_FEATURES), "label", c=1.0, epsilon=0.1)


def fit_linear_svr(t: MineTables) -> DataFrame:
    rows = scaled_rows(t, SVR_FEATURES)
    weights = support_vector_weights(rows.filter("split = 'train'"))
    test = _zero_filled(rows.filter("split = 'test'"), SVR_FEATURES)
    return _predictions(test.withColumn("prediction", linear(_inputs(SVR_FEATURES), weights)))


def fit_mlp(t: MineTables) -> DataFrame:
    return _train_and_test(t, MLP_FEATURES, mlp_spec())


def fit_lstm(t: MineTables) -> DataFrame:
    spec = NN.ModelSpec(name="lstm", kind="lstm1", n_inputs=len(LSTM_FEATURES), lstm_units=30,
                        hidden=(60, 30, 15), epochs=50, batch_size=5, learning_rate=0.001, seed=SEED)
    return _train_and_test(t, LSTM_FEATURES, spec)


MLP_GRID_BATCH = (10, 20)
MLP_GRID_EPOCHS = (20, 40, 60, 100)
MLP_GRID_OPTIMIZERS = ("adam", "rmsprop")


def mlp_grid_search(t: MineTables, folds: int = 3) -> DataFrame:
    """3-fold cross-validated MSE for 16 network settings, all trained in the same passes."""
    rows = scaled_rows(t, MLP_FEATURES).filter(F.col("split") == "train") \
        .withColumn("fold", (FE.hash_fraction("cycle_id", SPLIT_SEED + 2) % folds).cast("int"))
    shared_root(t.spark)
    listed = [(b, e, o) for b in MLP_GRID_BATCH for e in MLP_GRID_EPOCHS for o in MLP_GRID_OPTIMIZERS]
    specs = [mlp_spec(f"s{i}_f{k}", epochs=e, batch_size=b, optimizer=o, train_fold=k)
             for i, (b, e, o) in enumerate(listed) for k in range(folds)]
    trainer = NN.ParallelTrainer(rows, specs, seed=SEED)
    trainer.fit()
    losses = trainer.final_losses()
    means = [float(np.mean([losses[f"s{i}_f{k}"][1] for k in range(folds)])) for i in range(len(listed))]
    best = min(range(len(listed)), key=lambda i: (means[i], i))
    b, e, o = listed[best]
    final = mlp_spec("best", epochs=e, batch_size=b, optimizer=o)
    refit = NN.ParallelTrainer(rows.withColumn("fold", F.lit(0)), [final], seed=SEED)
    theta = refit.fit()["best"]
    save_network(t.spark, final, theta, "mlp_best")
    out = [(b, e, o, means[i], i == best) for i, (b, e, o) in enumerate(listed)]
    return t.spark.createDataFrame(out, "batch_size int, epochs int, optimizer string, "
                                        "mean_mse double, best boolean")


def save_network(spark: SparkSession, spec: NN.ModelSpec, theta: np.ndarray, name: str) -> str:
    """Store a network's spec and parameters under the shared folder as a one-row table."""
    path = f"{new_work_dir(spark, 'models')}/{name}"
    meta = {k: v for k, v in spec.__dict__.items() if k != "shapes"}
    spark.createDataFrame([(json.dumps(meta), theta.tolist())], "spec string, theta array<double>") \
        .write.mode("overwrite").parquet(path)
    return path


def gradient_importance(t: MineTables) -> DataFrame:
    """Mean |d prediction / d input| of the fitted network over all training rows, ranked."""
    rows = scaled_rows(t, MLP_FEATURES)
    shared_root(t.spark)
    spec = mlp_spec()
    data = rows.withColumn("fold", F.when(F.col("split") == "train", 0).otherwise(1))
    theta = NN.ParallelTrainer(data, [spec], eval_fold=1, seed=SEED).fit()[spec.name]
    imp = NN.mean_abs_input_gradient(rows, spec, theta, list(MLP_FEATURES)).collect()
    ranked = sorted(((r.feature, float(r.importance)) for r in imp), key=lambda p: (-p[1], p[0]))
    return t.spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ranked)],
                                   "feature string, importance double, rank int")


def learning_curve(t: MineTables, epochs: int = 50) -> DataFrame:
    """Train and validation loss (MSE) and RMSE after every epoch of the network."""
    rows = scaled_rows(t, MLP_FEATURES, split="ordered").filter(F.col("split") != "test")
    shared_root(t.spark)
    data = rows.withColumn("fold", F.when(F.col("split") == "train", 0).otherwise(1))
    spec = mlp_spec(epochs=epochs)
    trainer = NN.ParallelTrainer(data, [spec], eval_fold=1, seed=SEED)
    trainer.fit()
    after = [trainer.history[e][spec.name] for e in range(1, epochs)] + [trainer.final_losses()[spec.name]]
    out = [(e + 1, float(tr), float(ev), float(np.sqrt(tr)), float(np.sqrt(ev)))
           for e, (tr, ev) in enumerate(after)]
    return t.spark.createDataFrame(out, "epoch int, train_loss double, val_loss double, "
                                        "train_rmse double, val_rmse double")


# ---------------------------------------------------------------------------
# Exported network and the model comparison.

def load_network(spark: SparkSession, path: str) -> tuple[NN.ModelSpec, np.ndarray]:
    """A network that ``save_network`` stored."""
    row = spark.read.parquet(path).first()
    spec = json.loads(row.spec)
    return NN.ModelSpec(**spec | {"hidden": tuple(spec["hidden"])}), np.array(row.theta)


def score_exported_network(t: MineTables) -> DataFrame:
    """Fit the network, export it, and score every training row with the export on float32 inputs.

    ``in_spark`` is the fitted network on the unrounded inputs, so the export can be
    checked row by row.
    """
    rows = scaled_rows(t, MLP_FEATURES)
    shared_root(t.spark)
    spec = mlp_spec()
    data = rows.withColumn("fold", F.when(F.col("split") == "train", 0).otherwise(1))
    theta = NN.ParallelTrainer(data, [spec], eval_fold=1, seed=SEED).fit()[spec.name]
    exported = load_network(t.spark, save_network(t.spark, spec, theta, "pass_network"))
    fitted = NN.predict(rows.select("cycle_id", "passes", "features"), spec, theta, out="in_spark")
    scored = NN.predict(fitted.withColumn("features", F.col("features").cast("array<float>")), *exported)
    return scored.select("cycle_id", "passes", "prediction", "in_spark").withColumn("rounded", round_to_long("prediction"))


COMPARED_MODELS = ("linear", "tree", "forest", "boosted", "linear_svr", "mlp", "lstm")


def side_by_side(spark: SparkSession, fits: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Results of ``fits``, which run at the same time: one model's many short steps leave cores idle that others use."""
    with ThreadPoolExecutor(len(fits)) as pool:
        begun = {name: pool.submit(inheritable_thread_target(spark)(fit)) for name, fit in fits.items()}
    return {name: fit.result() for name, fit in begun.items()}


def compare_models(t: MineTables) -> DataFrame:
    """Train several pass regressors, score every modelling row and compare them.

    One row per model and split: rows, MSE, RMSE and MAE of the rounded
    prediction, the measured payload and the tonnage the predictions imply
    (``payload + (predicted - passes) * bucket capacity``, unscaled).
    """
    shared_root(t.spark)
    rows = stored(model_rows(t), "model-rows")
    train = rows.filter("split = 'train'")

    def linear_scores() -> DataFrame:
        return linear_model(train).transform(_zero_filled(rows, LINEAR_FEATURES))

    def tree_scores() -> DataFrame:
        return tree_model(train).predict(_zero_filled(rows, TREE_FEATURES))

    def forest_scores() -> DataFrame:
        return forest_model(train).predict(_zero_filled(rows, FOREST_FEATURES))

    def boosted_scores() -> DataFrame:
        (boosted,), _ = boost(boosting_rows(train), BOOSTED_INPUTS, [Setting()], seed=SEED)
        return boosted.predict(_zero_filled(rows, BOOSTED_FEATURES))

    def linear_svr_scores() -> DataFrame:
        scaled = scaled_rows(t, SVR_FEATURES)
        weights = support_vector_weights(scaled.filter("split = 'train'"))
        return _zero_filled(scaled, SVR_FEATURES).withColumn("prediction", linear(_inputs(SVR_FEATURES), weights))

    def network_scores(cols, spec: NN.ModelSpec) -> DataFrame:
        sr = scaled_rows(t, cols)
        data = sr.withColumn("fold", F.when(F.col("split") == "train", 0).otherwise(1))
        theta = NN.ParallelTrainer(data, [spec], eval_fold=1, seed=SEED).fit()[spec.name]
        return NN.predict(sr.select("cycle_id", "features"), spec, theta)

    lstm = NN.ModelSpec(name="lstm", kind="lstm1", n_inputs=len(LSTM_FEATURES), lstm_units=30, hidden=(60, 30, 15),
                        epochs=50, batch_size=5, seed=SEED)
    fits = {"linear": linear_scores, "tree": tree_scores, "forest": forest_scores, "boosted": boosted_scores,
            "linear_svr": linear_svr_scores, "mlp": lambda: network_scores(MLP_FEATURES, mlp_spec()),
            "lstm": lambda: network_scores(LSTM_FEATURES, lstm)}
    scored = [scores.select("cycle_id", "prediction", F.lit(name).alias("model"))
              for name, scores in side_by_side(t.spark, fits).items()]
    allp = scored[0]
    for s in scored[1:]:
        allp = allp.unionByName(s)
    facts = rows.select("cycle_id", "split", "passes", "bucket_capacity", "payload_t")
    joined = allp.join(facts, "cycle_id").withColumn("rounded", round_to_long("prediction"))
    err = (F.col("rounded") - F.col("passes")).cast("double")
    return joined.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"), F.sum("payload_t").alias("measured_tonnes"),
        F.sum(F.col("payload_t") + err * F.col("bucket_capacity")).alias("implied_tonnes"))
