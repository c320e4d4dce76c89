"""Modelling features built from the training rows (valid loads)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.operators import features as FE
from haulkit.operators.profiling import pairwise_correlations
from haulkit.plans import core
from haulkit.plans.loads import PASS_TRAINING_ROWS_SQL
from haulkit.session import stored
from haulkit.sources.tables import MineTables

FEATURES = core.TRAINING_FEATURES

# Loader names the production encoder was fitted on, in its column order.
LOADER_CATEGORIES = ("SE001", "SE002", "SE003", "SH011", "WL019")
LOADER_COLUMNS = tuple(f"loader_{c}" for c in LOADER_CATEGORIES)

# Feature order of the linear pass model: eight measures, then the loader indicators.
LINEAR_FEATURES = ("block_tonnes", "bucket_volume", "bucket_capacity", "truck_capacity",
                   "block_density", "load_seconds", "queue_length", "block_elevation") + LOADER_COLUMNS

SPLIT_SEED = 42


def training_rows(t: MineTables) -> DataFrame:
    return core.pass_training_rows_frame(t)


def one_hot_fit(t: MineTables) -> DataFrame:
    rows = training_rows(t)
    cats = FE.fit_categories(rows, "loader_name").labels
    return FE.indicator_rows(rows, "cycle_id", "loader_name", cats)


def one_hot_apply(t: MineTables) -> DataFrame:
    return training_rows(t).select(
        "cycle_id", *[c.alias(n) for n, c in
                      FE.indicator_columns("loader_name", LOADER_CATEGORIES, "loader_").items()])


ONE_HOT_APPLY_SQL = "WITH tr AS (" + PASS_TRAINING_ROWS_SQL + ")\nSELECT cycle_id, " + ", ".join(
    f"CAST(coalesce(loader_name = '{c}', false) AS INTEGER) AS loader_{c}" for c in LOADER_CATEGORIES) + " FROM tr"

ONE_HOT_FIT_SQL = "WITH tr AS (" + PASS_TRAINING_ROWS_SQL + """),
cats AS (SELECT DISTINCT loader_name AS category FROM tr WHERE loader_name IS NOT NULL)
SELECT tr.cycle_id, cats.category, CAST(coalesce(tr.loader_name = cats.category, false) AS INTEGER) AS indicator
FROM tr, cats"""


def min_max_scale(t: MineTables) -> DataFrame:
    rows = stored(training_rows(t), "training-rows")
    bounds = FE.fit_min_max(rows, FEATURES)
    return rows.select("cycle_id", *[FE.scale_min_max(c, bounds[c]).alias(c) for c in FEATURES])


MIN_MAX_SCALE_SQL = "WITH tr AS (" + PASS_TRAINING_ROWS_SQL + "),\nb AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in FEATURES) + " FROM tr)\nSELECT cycle_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
    for c in FEATURES) + " FROM tr, b"


def screen_features(t: MineTables, min_abs_corr: float = 0.2) -> DataFrame:
    """Features with non-zero variance and |corr(feature, passes)| >= ``min_abs_corr``."""
    rows = training_rows(t)
    corr = pairwise_correlations(rows, ["passes", *FEATURES]).filter(
        (F.col("x") == "passes") & (F.col("y") != "passes"))
    var = rows.agg(*[F.var_samp(F.col(c)).alias(c) for c in FEATURES])
    var_long = var.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("var")) for c in FEATURES])).alias("_v")) \
        .select("_v.*")
    return (corr.select(F.col("y").alias("feature"), F.abs("corr").alias("abs_corr"))
            .join(var_long, "feature")
            .filter((F.col("var") > 0) & (F.col("abs_corr") >= min_abs_corr))
            .select("feature", "abs_corr"))


SCREEN_FEATURES_SQL = "WITH tr AS (" + PASS_TRAINING_ROWS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, abs(corr(passes, {c})) AS abs_corr FROM tr "
    f"HAVING var_samp({c}) > 0 AND abs(corr(passes, {c})) >= 0.2" for c in FEATURES)


def with_loader_indicators(rows: DataFrame) -> DataFrame:
    return rows.withColumns(FE.indicator_columns("loader_name", LOADER_CATEGORIES, "loader_"))


def assemble_features(t: MineTables) -> DataFrame:
    rows = with_loader_indicators(training_rows(t))
    return rows.select("cycle_id",
                       F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in LINEAR_FEATURES])
                       .alias("features"),
                       F.col("passes").cast("double").alias("label"))


def with_random_split(rows: DataFrame, test_share: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    return FE.split_random(rows, "cycle_id", [("test", test_share), ("train", 1.0 - test_share)], seed)


def split_random(t: MineTables) -> DataFrame:
    return with_random_split(training_rows(t)).select("cycle_id", "split")


def with_ordered_split(rows: DataFrame) -> DataFrame:
    return FE.split_ordered(rows, [F.col("load_start").asc_nulls_last(), F.col("cycle_id")])


def split_ordered(t: MineTables) -> DataFrame:
    return with_ordered_split(training_rows(t)).select("cycle_id", "position", "split")


SPLIT_ORDERED_SQL = "WITH tr AS (" + PASS_TRAINING_ROWS_SQL + """),
p AS (SELECT cycle_id, row_number() OVER (ORDER BY load_start ASC NULLS LAST, cycle_id) - 1 AS position,
             count(*) OVER () AS n FROM tr)
SELECT cycle_id, position,
  CASE WHEN position < floor(75 * n / 100) THEN 'train'
       WHEN position < floor(90 * n / 100) THEN 'validation' ELSE 'test' END AS split
FROM p"""

SPLIT_RANDOM_SQL = "WITH tr AS (" + PASS_TRAINING_ROWS_SQL + """)
SELECT cycle_id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(cycle_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 2000
                      THEN 'test' ELSE 'train' END AS split
FROM tr"""


ASSEMBLE_FEATURES_SQL = "WITH tr AS (" + PASS_TRAINING_ROWS_SQL + ")\nSELECT cycle_id, [" + ", ".join(
    [f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in LINEAR_FEATURES[:8]]
    + [f"CAST(coalesce(loader_name = '{c}', false) AS DOUBLE)" for c in LOADER_CATEGORIES]) + \
    "] AS features, CAST(passes AS DOUBLE) AS label FROM tr"
