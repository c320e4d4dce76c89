import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulkit import jobs


def test_profile_text_rules(spark, sf001):
    df = jobs.prepare_cycles_text(spark, sf001)
    bad = df.filter(~((F.col("payload") > 150) & F.col("pass_tonnes").between(180, 400)
                      & (F.col("loader_state") == "READY"))).count()
    assert bad == 0
    assert df.filter(F.col("origin") == "DES").count() == 0
    assert df.count() > 0


def test_profile_typed_rules(spark, sf001):
    df = jobs.prepare_cycles_typed(spark, sf001)
    assert df.filter((F.col("passes") < 4) | (F.col("bucket_capacity") == 0)).count() == 0
    assert dict(df.dtypes)["load_start"] == "timestamp_ntz"
    assert df.select("cycle_id").distinct().count() == df.count()


def test_publish_layers_lists_each_layer(spark, sf001):
    rows = {(r.database, r.table_name) for r in jobs.publish_layers(spark, sf001).collect()}
    assert rows == {("haulkit_raw", "haul_cycles"), ("haulkit_processed", "cycles"),
                    ("haulkit_presentation", "features")}
    assert spark.table("haulkit_presentation.features").count() > 0


def test_compare_models(spark, sf001):
    rows = jobs.compare_models(spark, sf001).collect()
    assert {r.model for r in rows} == set(jobs_models())
    for r in rows:
        assert r.rmse >= r.mae >= 0 and math.isclose(r.rmse ** 2, r.mse, rel_tol=1e-9)


def jobs_models():
    from haulkit.plans.modelling import COMPARED_MODELS
    return COMPARED_MODELS


def test_exported_network_scores_like_spark(spark, sf001):
    pdf = jobs.score_exported_network(spark, sf001).toPandas()
    assert pdf["prediction"].notna().all()
    assert ((pdf["prediction"] - pdf["in_spark"]).abs() <= 1e-4 * pdf["in_spark"].abs().clip(lower=1)).all()
