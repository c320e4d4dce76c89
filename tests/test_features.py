import pytest

from haulkit import jobs
from haulkit.plans import features as FT


def test_split_ordered_ten_rows(spark):
    from pyspark.sql import functions as F
    rows = spark.range(10).select(F.col("id").alias("cycle_id"),
                                  F.timestamp_seconds(F.col("id") * 100).alias("load_start"))
    got = FT.with_ordered_split(rows).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in got} == {"train": 7, "validation": 2, "test": 1}


def test_fitted_categories_reject_unseen_names(spark, sf001):
    from haulkit.operators.features import fit_categories
    from haulkit.sources.tables import MineTables
    model = fit_categories(FT.training_rows(MineTables(spark, sf001)), "loader_name")
    assert list(model.labels) == sorted(model.labels)
    # A loader name that no training row carries.
    unseen = spark.createDataFrame([("NOT-A-LOADER",)], "loader_name string")
    with pytest.raises(Exception):
        model.transform(unseen).collect()


def test_random_split_share_on_a_large_table(spark):
    import os
    from tests.conftest import DATA_ROOT
    rows = jobs.split_random(spark, os.path.join(DATA_ROOT, "sf0.1")).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in rows}
    n = sum(counts.values())
    assert n >= 10_000
    assert abs(counts["test"] / n - 0.2) <= 0.01
