"""Building blocks shared by the cycle jobs.

* live cycles: soft-deleted rows removed, exact repeats collapsed;
  ``cycle_id`` is the row key (a corrected cycle gets a new row key).
* the current shovel record of a loading event (highest id, only if live);
* the flattened fleet tree (unit -> sub-fleet -> root, all live);
* the chosen pass-sensor row of a cycle (live, highest id);
* state codes resolved through the three-level state catalog;
* valid loads and the modelling rows built from them.

Fact-to-fact joins shuffle on their keys; dimensions are tiny fixed-size
tables that Spark broadcasts on its own size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkit.functions import measures as M
from haulkit.functions import parsing as P
from haulkit.functions.timestamps import seconds_between
from haulkit.operators.joins import left_join_spreading_nulls
from haulkit.operators.versions import latest_version, live_rows, one_per_row_key
from haulkit.sources.tables import MineTables

READY = "READY"


def live_cycles(t: MineTables, columns: Sequence[str] = ()) -> DataFrame:
    """One row per live cycle with ``cycle_id`` and the requested source columns."""
    wanted = ["id"] + [c for c in columns if c != "id"]
    hc = live_rows(t.haul_cycles)
    return one_per_row_key(hc.select(*wanted), "id").withColumnRenamed("id", "cycle_id")


def shovel_records(t: MineTables) -> DataFrame:
    """Current version of each loading event (highest id per ``id_palas``), only if live."""
    cur = latest_version(
        t.shovel_loads, key="id_palas", version="id",
        columns=["id_equipo", "id_locacion", "id_poligono", "cola", "isspot"])
    return cur.select(
        "id_palas", F.col("id").alias("record_id"), F.col("id_equipo").alias("loader_id"),
        F.col("id_locacion").alias("load_site_id"), F.col("id_poligono").alias("block_id"),
        "cola", "isspot")


def fleet_units(t: MineTables) -> DataFrame:
    """Live units under a live sub-fleet under a live root; a broken link drops the unit."""
    eq = live_rows(t.equipment)
    units = eq.filter(~F.col("isflota") & (F.col("id_flota") != 0)).select(
        F.col("id").alias("unit_id"), F.col("nombre").alias("unit_name"),
        F.col("id_flota").alias("sub_fleet_id"),
        "capacidad_vol", "capacidad_pes", "capacidadtanque")
    subs = eq.select(F.col("id").alias("sub_fleet_id"), F.col("nombre").alias("sub_fleet_name"),
                     F.col("id_flota").alias("root_id"))
    roots = eq.filter(F.col("id_flota") == 0).select(
        F.col("id").alias("root_id"), F.col("nombre").alias("root_name"))
    return (units.join(subs, "sub_fleet_id").join(roots, "root_id")
            .select("unit_id", "unit_name", "sub_fleet_id", "sub_fleet_name", "root_id",
                    "root_name", "capacidad_vol", "capacidad_pes", "capacidadtanque"))


def fleet_table(t: MineTables) -> DataFrame:
    """``fleet_units`` as a written table.

    Spark overestimates the joined tree by far and would rather send the cycles to
    every executor; with the written table's size it broadcasts the fleet.
    """
    return t.derived("fleet-units", lambda: fleet_units(t))


def chosen_pass_rows(t: MineTables) -> DataFrame:
    """Per cycle business key: the live pass-sensor row with the highest id."""
    rows = live_rows(t.pass_sensors).select(  # counts and sums travel, not the arrays
        "id_cargadescarga", F.col("id").alias("pass_row_id"),
        P.count_elements(F.col("coord_x")).cast("int").alias("passes"),
        P.pass_tonnes(F.col("tonelaje")).alias("pass_tonnes"), "has_block")
    best = rows.groupBy("id_cargadescarga").agg(
        F.max(F.struct("pass_row_id", "passes", "pass_tonnes", "has_block")).alias("_r"))
    return best.select("id_cargadescarga", "_r.*")


def cycle_pass_facts_frame(t: MineTables, extra: Sequence[str] = (), where: Column | None = None,
                           where_passes: Column | None = None) -> DataFrame:
    """Live cycles with their chosen pass row, pass count and pass tonnes.

    Copies of a cycle share its business key, which is never null, so the
    live rows are joined to the pass rows first and the copies collapsed
    afterwards on ``(business key, row key)``: that deduplication reuses the
    join's partitioning, and the cycles are shuffled once instead of twice.
    """
    wanted = ["id", "id_cargadescarga"] + [c for c in extra if c not in ("id", "id_cargadescarga")]
    hc = live_rows(t.haul_cycles).select(*wanted)
    if where is not None:  # a condition on the cycles alone, applied in the scan
        hc = hc.filter(where)
    pr = chosen_pass_rows(t)
    facts = hc.join(pr, "id_cargadescarga", "left").withColumns({
        "passes": F.coalesce(F.col("passes"), F.lit(0)).cast("int"),
        "pass_tonnes": F.coalesce(F.col("pass_tonnes"), F.lit(0.0))})
    if where_passes is not None:  # copies agree on it, and a stream need not remember what it drops
        facts = facts.filter(where_passes)
    return facts.dropDuplicates(["id_cargadescarga", "id"]).withColumnRenamed("id", "cycle_id")


def with_shovel_record(cycles: DataFrame, t: MineTables) -> DataFrame:
    """Left-join each cycle's current live shovel record on ``id_palas``."""
    return left_join_spreading_nulls(cycles, shovel_records(t), "id_palas", "cycle_id")


def state_codes(t: MineTables) -> DataFrame:
    """Per state code: names from its lowest catalog id and whether it rolls up to READY.

    Detail -> secondary (detail's ``id_tipo_estad`` = secondary ``id``) ->
    primary (same link).  A code is READY when any catalog row carrying it
    has a primary named exactly ``READY``.
    """
    cat = t.state_catalog
    sec = cat.select(F.col("id").alias("_sec_id"), F.col("nombre").alias("secondary_name"),
                     F.col("id_tipo_estad").alias("_prim_id"))
    prim = cat.select(F.col("id").alias("_prim_id"), F.col("nombre").alias("primary_name"))
    resolved = (cat.select(F.col("id").alias("catalog_id"), "id_detal_estado",
                           F.col("nombre").alias("detail_name"),
                           F.col("id_tipo_estad").alias("_sec_id"))
                .join(sec, "_sec_id", "left").join(prim, "_prim_id", "left"))
    return resolved.groupBy("id_detal_estado").agg(
        F.min_by(F.struct("detail_name", "secondary_name", "primary_name"),
                 F.col("catalog_id")).alias("_n"),
        F.max(F.coalesce(F.col("primary_name") == F.lit(READY), F.lit(False))).alias("is_ready"),
    ).select("id_detal_estado", "_n.detail_name", "_n.secondary_name", "_n.primary_name",
             "is_ready")


def state_names_frame(t: MineTables) -> DataFrame:
    """Each live state change with detail, secondary and primary names (one row per catalog match)."""
    cat = t.state_catalog
    sec = cat.select(F.col("id").alias("_sec_id"), F.col("nombre").alias("secondary_name"),
                     F.col("id_tipo_estad").alias("_prim_id"))
    prim = cat.select(F.col("id").alias("_prim_id"), F.col("nombre").alias("primary_name"))
    detail = cat.select("id_detal_estado", F.col("nombre").alias("detail_name"),
                        F.col("id_tipo_estad").alias("_sec_id"))
    st = live_rows(t.equipment_states)
    return (st.join(detail, "id_detal_estado", "left")
            .join(sec, "_sec_id", "left").join(prim, "_prim_id", "left")
            .select(F.col("id").alias("state_id"), F.col("id_equipo").alias("unit_id"),
                    "id_detal_estado", F.col("tiempo_inicio").alias("started"),
                    "detail_name", "secondary_name", "primary_name"))


def timed_states(t: MineTables) -> DataFrame:
    """Live state changes with a start time, their names and READY flag."""
    st = live_rows(t.equipment_states).filter(F.col("tiempo_inicio").isNotNull())
    return (st.select(F.col("id").alias("state_id"), F.col("id_equipo").alias("unit_id"),
                      "id_detal_estado", F.col("tiempo_inicio").alias("started"))
            .join(state_codes(t), "id_detal_estado", "left")
            .withColumn("is_ready", F.coalesce(F.col("is_ready"), F.lit(False))))


def unit_latest_state_frame(t: MineTables) -> DataFrame:
    """Per unit, its latest live state change (ties to the highest id) with names."""
    st = timed_states(t).filter(F.col("unit_id").isNotNull())
    best = st.groupBy("unit_id").agg(F.max(F.struct(
        "started", "state_id", "id_detal_estado", "detail_name", "secondary_name",
        "primary_name")).alias("_s"))
    return best.select("unit_id", "_s.state_id", "_s.id_detal_estado", "_s.started",
                       "_s.detail_name", "_s.secondary_name", "_s.primary_name")


# Plausibility rules for a load used in modelling: payload above 150 t, pass
# tonnes within 180-400 t, at least four passes, a non-zero bucket capacity.
VALID_LOAD_RULES = {"min_payload_t": 150.0, "pass_tonnes_range": (180.0, 400.0),
                    "min_passes": 4}


def valid_loads_frame(t: MineTables, extra: Sequence[str] = (),
                      rules: dict | None = None) -> DataFrame:
    """Live cycles whose payload, pass tonnes, pass count and bucket capacity are plausible."""
    r = dict(VALID_LOAD_RULES, **(rules or {}))
    lo, hi = r["pass_tonnes_range"]
    payload = M.payload_tonnes("tonelajevims")
    plausible = (payload > r["min_payload_t"]) & ~F.isnan(payload)  # Spark ranks NaN above all numbers
    cyc = cycle_pass_facts_frame(t, ["id_palas", "tonelajevims", *extra], plausible,
                                 F.col("pass_tonnes").between(lo, hi) & (F.col("passes") >= r["min_passes"]))
    rec = shovel_records(t)
    units = fleet_table(t).select(F.col("unit_id").alias("loader_id"),
                                  F.col("capacidad_pes").alias("bucket_t"))
    out = (cyc.join(rec, "id_palas", "left").join(units, "loader_id", "left")
           .withColumn("payload_t", payload))
    return out.filter(F.col("bucket_t") != 0)


TRAINING_FEATURES = (
    "bucket_capacity", "bucket_volume", "truck_capacity", "block_density", "block_tonnes",
    "load_seconds", "queue_length", "block_elevation", "shift_start_hour",
)


def pass_training_rows_frame(t: MineTables) -> DataFrame:
    """One modelling row per valid load; the label is the pass count."""
    vl = valid_loads_frame(t, extra=["id_equipo", "tiem_carga", "tiem_acarreo", "id_turnocarga"])
    units = fleet_table(t)
    loader = units.select(F.col("unit_id").alias("loader_id"), F.col("unit_name").alias("loader_name"),
                          F.col("capacidad_vol").alias("bucket_volume"))
    truck = units.select(F.col("unit_id").alias("id_equipo"),
                         F.col("capacidad_pes").alias("truck_capacity"))
    blocks = t.dig_blocks.select(F.col("id").alias("block_id"),
                                 F.col("densidad").alias("block_density"),
                                 F.col("tonelaje_inicial").alias("block_tonnes"),
                                 F.col("nivel").alias("block_elevation"))
    shifts = live_rows(t.shifts).select(F.col("id").alias("id_turnocarga"),
                                        F.col("horaini").alias("shift_start_hour"))
    return (vl.join(loader, "loader_id", "left").join(truck, "id_equipo", "left")
            .join(blocks, "block_id", "left").join(shifts, "id_turnocarga", "left")
            .select("cycle_id", "loader_name", F.col("tiem_carga").alias("load_start"),
                    F.col("passes").cast("int").alias("passes"),
                    F.col("bucket_t").cast("double").alias("bucket_capacity"),
                    F.col("bucket_volume").cast("double"),
                    F.col("truck_capacity").cast("double"),
                    F.col("block_density").cast("double"),
                    F.col("block_tonnes").cast("double"),
                    seconds_between("tiem_carga", "tiem_acarreo").alias("load_seconds"),
                    F.col("cola").cast("double").alias("queue_length"),
                    F.col("block_elevation").cast("double"),
                    F.col("shift_start_hour").cast("double"),
                    "payload_t"))
