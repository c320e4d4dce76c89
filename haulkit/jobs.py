"""Job entry points: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the raw tables as ``<table>.parquet``.
Nothing here collects rows; callers write or display the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from haulkit.plans import (cleaning, extract, features, loads, lookups, modelling, operations, profiles, reports,
                           timing)
from haulkit.sources.tables import MineTables
from haulkit.streaming import cycles as streams


def _job(plan: Callable[[MineTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The plan as a function of a session and the folder of its tables."""
    @wraps(plan)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(MineTables(spark, tables_dir))
    return run


fleet_valid_load_totals = _job(loads.fleet_valid_load_totals)
latest_shovel_records = _job(loads.latest_shovel_records)
fleet_hierarchy = _job(loads.fleet_hierarchy)
cycle_pass_facts = _job(loads.cycle_pass_facts)
valid_loads = _job(loads.valid_loads)
pass_training_rows = _job(loads.pass_training_rows)
null_profile = _job(cleaning.null_profile)
sparse_columns = _job(cleaning.sparse_columns)
impute_modes = _job(cleaning.impute_modes)
dedup_cycles = _job(cleaning.dedup_cycles)
dedup_scalar_columns = _job(cleaning.dedup_scalar_columns)
fill_cycle_timestamps = _job(cleaning.fill_cycle_timestamps)
offset_cycle_times = _job(cleaning.offset_cycle_times)
cycle_local_times = _job(cleaning.cycle_local_times)
replace_void_token = _job(cleaning.replace_void_token)
quartiles = _job(cleaning.quartiles)
approx_quartiles = _job(cleaning.approx_quartiles)
clip_load_seconds = _job(cleaning.clip_load_seconds)
fill_zero = _job(cleaning.fill_zero)
distinct_locations = _job(cleaning.distinct_locations)
pass_count_distribution = _job(cleaning.pass_count_distribution)
table_summary = _job(cleaning.table_summary)
truck_ready_times = _job(timing.truck_ready_times)
shovel_cycle_extract = _job(timing.shovel_cycle_extract)
loader_productivity = _job(timing.loader_productivity)
truck_state_at_load = _job(timing.truck_state_at_load)
one_hot_fit = _job(features.one_hot_fit)
one_hot_apply = _job(features.one_hot_apply)
min_max_scale = _job(features.min_max_scale)
screen_features = _job(features.screen_features)
assemble_features = _job(features.assemble_features)
split_random = _job(features.split_random)
split_ordered = _job(features.split_ordered)
feature_ranges = _job(reports.feature_ranges)
rank_by_stddev = _job(reports.rank_by_stddev)
correlation_matrix = _job(reports.correlation_matrix)
dig_point_counts = _job(reports.dig_point_counts)
regression_metrics = _job(reports.regression_metrics)
tonnage_impact = _job(reports.tonnage_impact)
tonnage_totals = _job(reports.tonnage_totals)
actual_vs_predicted_counts = _job(reports.actual_vs_predicted_counts)
fit_linear = _job(modelling.fit_linear)
fit_tree = _job(modelling.fit_tree)
fit_forest = _job(modelling.fit_forest)
fit_boosted = _job(modelling.fit_boosted)
tree_importance = _job(modelling.tree_importance)
ols_summary = _job(modelling.ols_summary)
score_batch = _job(modelling.score_batch)
validate_saved_model = _job(modelling.validate_saved_model)
grid_search = _job(modelling.grid_search)
fit_linear_svr = _job(modelling.fit_linear_svr)
fit_mlp = _job(modelling.fit_mlp)
fit_lstm = _job(modelling.fit_lstm)
mlp_grid_search = _job(modelling.mlp_grid_search)
gradient_importance = _job(modelling.gradient_importance)
learning_curve = _job(modelling.learning_curve)
score_exported_network = _job(modelling.score_exported_network)
compare_models = _job(modelling.compare_models)
haul_cycle_extract = _job(extract.haul_cycle_extract)
prepare_cycles_text = _job(profiles.prepare_cycles_text)
prepare_cycles_typed = _job(profiles.prepare_cycles_typed)
prepare_cycles_clipped = _job(profiles.prepare_cycles_clipped)
build_feature_table = _job(profiles.build_feature_table)
publish_layers = _job(profiles.publish_layers)
cycle_site_lookup = _job(lookups.cycle_site_lookup)
cycle_route_nodes = _job(lookups.cycle_route_nodes)
cycle_dry_tonnes = _job(lookups.cycle_dry_tonnes)
shift_cycles = _job(lookups.shift_cycles)
payload_efficiency = _job(lookups.payload_efficiency)
elevation_change = _job(lookups.elevation_change)
route_profile = _job(lookups.route_profile)
fuel_usage = _job(lookups.fuel_usage)
estimate_passes = _job(lookups.estimate_passes)
repair_pass_count = _job(lookups.repair_pass_count)
convert_units = _job(lookups.convert_units)
round_block_tonnage = _job(lookups.round_block_tonnage)
block_origin = _job(lookups.block_origin)
exclude_origins = _job(lookups.exclude_origins)
exclude_origins_report = _job(lookups.exclude_origins_report)
reconcile_loader_state = _job(lookups.reconcile_loader_state)
state_names = _job(lookups.state_names)
unit_latest_state = _job(lookups.unit_latest_state)
stream_encode_scale = streams.stream_encode_scale
stream_score_cycles = streams.stream_score_cycles

dump_site_congestion = _job(operations.dump_site_congestion)
material_movement = _job(operations.material_movement)
preview_cycles = _job(operations.preview_cycles)
quarantine_cycles = _job(operations.quarantine_cycles)
refresh_cycle_table = _job(operations.refresh_cycle_table)
shift_production = _job(operations.shift_production)
sort_cycles = _job(operations.sort_cycles)
top_pass_errors = _job(operations.top_pass_errors)
unit_time_usage = _job(operations.unit_time_usage)
backtest_pass_model = _job(modelling.backtest_pass_model)
