import pytest

from haulkit import jobs
from haulkit.plans import lookups as L
from tests.oracle import check_against_sql

CASES = [
    ("cycle_site_lookup", L.CYCLE_SITE_LOOKUP_SQL, ["cycle_id"]),
    ("cycle_route_nodes", L.CYCLE_ROUTE_NODES_SQL, ["cycle_id"]),
    ("cycle_dry_tonnes", L.CYCLE_DRY_TONNES_SQL, ["cycle_id"]),
    ("shift_cycles", L.SHIFT_CYCLES_SQL, ["cycle_id"]),
    ("payload_efficiency", L.PAYLOAD_EFFICIENCY_SQL, ["cycle_id"]),
    ("elevation_change", L.ELEVATION_CHANGE_SQL, ["cycle_id"]),
    ("route_profile", L.ROUTE_PROFILE_SQL, ["cycle_id"]),
    ("fuel_usage", L.FUEL_USAGE_SQL, ["cycle_id"]),
    ("estimate_passes", L.ESTIMATE_PASSES_SQL, ["cycle_id"]),
    ("repair_pass_count", L.REPAIR_PASS_COUNT_SQL, ["cycle_id"]),
    ("convert_units", L.CONVERT_UNITS_SQL, ["cycle_id"]),
    ("round_block_tonnage", L.ROUND_BLOCK_TONNAGE_SQL, ["block_id"]),
    ("block_origin", L.BLOCK_ORIGIN_SQL, ["block_id"]),
    ("reconcile_loader_state", L.RECONCILE_LOADER_STATE_SQL, ["cycle_id"]),
    ("state_names", L.STATE_NAMES_SQL, None),
    ("unit_latest_state", L.UNIT_LATEST_STATE_SQL, ["unit_id"]),
    ("exclude_origins", L.EXCLUDE_ORIGINS_SQL, ["cycle_id"]),
    ("exclude_origins_report", L.EXCLUDE_ORIGINS_REPORT_SQL, ["origin"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    check_against_sql(getattr(jobs, name)(spark, sf001), sql, sf001, key)


def test_exclude_origins_default_keeps_every_valid_load(spark, sf001):
    kept = jobs.exclude_origins(spark, sf001)
    assert kept.count() == jobs.valid_loads(spark, sf001).count()
