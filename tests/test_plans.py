"""Physical-plan checks for the data-preparation jobs.

No Cartesian products or nested-loop joins, no Python evaluation, and the
soft-delete filter pushed into the cycle table's scan.
"""
import pytest
from pyspark.sql import DataFrameWriter

from haulkit import jobs

DATA_JOBS = ["fleet_valid_load_totals", "valid_loads", "cycle_site_lookup", "cycle_route_nodes",
             "truck_ready_times", "shovel_cycle_extract", "truck_state_at_load", "fill_cycle_timestamps",
             "split_ordered", "dig_point_counts", "pass_training_rows", "cycle_pass_facts",
             "elevation_change", "estimate_passes"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch):
    """Plans of the tables that a job writes on its way, filled while it runs."""
    seen = []
    write = DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        seen.append(_plan(writer._df))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return seen


@pytest.mark.parametrize("name", DATA_JOBS)
def test_plan_has_no_cartesian_or_python(spark, sf001, plans, name):
    plans.append(_plan(getattr(jobs, name)(spark, sf001)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert all(bad not in plan for plan in plans), (name, bad)


@pytest.mark.parametrize("name", ["fleet_valid_load_totals", "cycle_site_lookup", "truck_ready_times"])
def test_live_filter_reaches_the_cycle_scan(spark, sf001, plans, name):
    plans.append(_plan(getattr(jobs, name)(spark, sf001)))
    scans = [line for plan in plans for line in plan.split("\n") if "haul_cycles.parquet" in line and "FileScan" in line]
    assert scans and all("IsNull(tiem_elimin)" in s for s in scans)


@pytest.mark.parametrize("limit", ["10m", "100k"])
def test_fleet_is_broadcast_and_cycles_are_not(spark, sf001, limit):
    """The smaller limit stands for facts that no longer fit."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        plan = _plan(jobs.valid_loads(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.split("\n") if "Join [loader_id" in line]
    assert joins and all("BroadcastHashJoin" in line and "BuildRight" in line for line in joins)
