import pytest

from haulkit import jobs


def test_nan_payloads_are_neither_valid_nor_zero(spark, sf001, tmp_path):
    """Payloads that are no number: made up for the test, in a copy of the cycles."""
    import os

    from pyspark.sql import functions as F
    for name in os.listdir(sf001):
        os.symlink(os.path.join(sf001, name), tmp_path / name)
    os.unlink(tmp_path / "haul_cycles.parquet")
    cycles = spark.read.parquet(f"{sf001}/haul_cycles.parquet")
    broken = F.when(F.col("id") % 2 == 0, float("nan")).otherwise(F.col("tonelajevims"))
    cycles.withColumn("tonelajevims", broken).write.parquet(str(tmp_path / "haul_cycles.parquet"))
    loads = jobs.valid_loads(spark, str(tmp_path))
    assert loads.filter("cycle_id % 2 = 0").count() == 0 < loads.count()
    filled = jobs.fill_zero(spark, str(tmp_path)).filter("cycle_id % 2 = 0")
    assert filled.filter("isnan(tonelajevims)").count() == filled.count() > 0
