"""Per-cycle lookups into the dimensions and per-cycle measures.

Every job here keeps one row per live cycle (except where a rule rejects
cycles).  Dimensions are fixed-size tables; the loading record is a fact
and joins by shuffle on ``id_palas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.functions import measures as M
from haulkit.functions import parsing as P
from haulkit.operators.versions import live_rows
from haulkit.plans import core
from haulkit.plans.sql_common import (CYCLE_PASS_FACTS, FLEET_UNITS, LIVE_CYCLES, PASS_ROWS,
                                      SHOVEL_RECORDS, STATE_CODES, VALID_LOADS, with_ctes)
from haulkit.sources.tables import MineTables


def cycle_site_lookup(t: MineTables) -> DataFrame:
    """Dump site, load site, dig block, shifts and unit names by left lookups in their roles."""
    cyc = core.live_cycles(t, ["id_palas", "id_descarga", "id_turnocarga", "id_turnodescarga",
                               "id_equipo"])
    cyc = core.with_shovel_record(cyc, t)
    dump = t.dump_sites.select(F.col("id").alias("id_descarga"),
                               F.col("nombre").alias("dump_site_name"),
                               F.col("nivel").alias("dump_level"))
    load = t.load_sites.select(F.col("id").alias("load_site_id"),
                               F.col("nombre").alias("load_site_name"),
                               F.col("radio").alias("load_site_radius"))
    block = t.dig_blocks.select(F.col("id").alias("block_id"), F.col("nombre").alias("block_name"),
                                F.col("densidad").alias("block_density"),
                                F.col("tonelaje_inicial").alias("block_tonnes"))
    shifts = live_rows(t.shifts)
    load_shift = shifts.select(F.col("id").alias("id_turnocarga"),
                               F.col("horaini").alias("load_shift_start"))
    dump_shift = shifts.select(F.col("id").alias("id_turnodescarga"),
                               F.col("horaini").alias("dump_shift_start"))
    units = core.fleet_table(t)
    truck = units.select(F.col("unit_id").alias("id_equipo"), F.col("unit_name").alias("truck_name"))
    loader = units.select(F.col("unit_id").alias("loader_id"), F.col("unit_name").alias("loader_name"))
    return (cyc.join(dump, "id_descarga", "left").join(load, "load_site_id", "left")
            .join(block, "block_id", "left").join(load_shift, "id_turnocarga", "left")
            .join(dump_shift, "id_turnodescarga", "left").join(truck, "id_equipo", "left")
            .join(loader, "loader_id", "left")
            .select("cycle_id", "dump_site_name", F.col("dump_level").cast("bigint"),
                    "load_site_name", F.col("load_site_radius").cast("double"), "block_name",
                    F.col("block_density").cast("double"), F.col("block_tonnes").cast("double"),
                    F.col("load_shift_start").cast("bigint"), F.col("dump_shift_start").cast("bigint"),
                    "truck_name", "loader_name"))


CYCLE_SITE_LOOKUP_SQL = with_ctes(LIVE_CYCLES, SHOVEL_RECORDS, FLEET_UNITS) + """
SELECT c.id AS cycle_id, d.nombre AS dump_site_name, d.nivel AS dump_level,
       l.nombre AS load_site_name, CAST(l.radio AS DOUBLE) AS load_site_radius,
       b.nombre AS block_name, b.densidad AS block_density, b.tonelaje_inicial AS block_tonnes,
       ls.horaini AS load_shift_start, ds.horaini AS dump_shift_start,
       tu.unit_name AS truck_name, lu.unit_name AS loader_name
FROM live_cycles c
LEFT JOIN dump_sites d ON d.id = c.id_descarga
LEFT JOIN shovel_records r ON r.id_palas = c.id_palas
LEFT JOIN load_sites l ON l.id = r.load_site_id
LEFT JOIN dig_blocks b ON b.id = r.block_id
LEFT JOIN (SELECT * FROM shifts WHERE tiem_elimin IS NULL) ls ON ls.id = c.id_turnocarga
LEFT JOIN (SELECT * FROM shifts WHERE tiem_elimin IS NULL) ds ON ds.id = c.id_turnodescarga
LEFT JOIN fleet_units tu ON tu.unit_id = c.id_equipo
LEFT JOIN fleet_units lu ON lu.unit_id = r.loader_id"""


def cycle_route_nodes(t: MineTables) -> DataFrame:
    """Second hop from load and dump sites to live road nodes flagged for that role."""
    cyc = core.with_shovel_record(core.live_cycles(t, ["id_palas", "id_descarga"]), t)
    nodes = live_rows(t.road_nodes)

    def role(flag: str, prefix: str) -> DataFrame:
        return nodes.filter(F.coalesce(F.col(flag), F.lit(False))).select(
            F.col("id").alias(f"_{prefix}_key"), F.col("id").alias(f"{prefix}_node_id"),
            F.col("nombre_nodo").alias(f"{prefix}_node_name"),
            F.col("idzona").alias(f"{prefix}_node_zone"))

    load_site = t.load_sites.select(F.col("id").alias("load_site_id"),
                                    F.col("id_nodo").alias("_load_key"))
    dump_site = t.dump_sites.select(F.col("id").alias("id_descarga"),
                                    F.col("id_nodo").alias("_dump_key"))
    return (cyc.join(load_site, "load_site_id", "left").join(role("loc_carga", "load"), "_load_key", "left")
            .join(dump_site, "id_descarga", "left").join(role("loc_descarga", "dump"), "_dump_key", "left")
            .select("cycle_id", "load_node_id", "load_node_name", "load_node_zone",
                    "dump_node_id", "dump_node_name", "dump_node_zone"))


CYCLE_ROUTE_NODES_SQL = with_ctes(LIVE_CYCLES, SHOVEL_RECORDS) + """
, nodes AS (SELECT * FROM road_nodes WHERE tiem_elimin IS NULL)
SELECT c.id AS cycle_id, ln.id AS load_node_id, ln.nombre_nodo AS load_node_name,
       ln.idzona AS load_node_zone, dn.id AS dump_node_id, dn.nombre_nodo AS dump_node_name,
       dn.idzona AS dump_node_zone
FROM live_cycles c
LEFT JOIN shovel_records r ON r.id_palas = c.id_palas
LEFT JOIN load_sites l ON l.id = r.load_site_id
LEFT JOIN nodes ln ON ln.id = l.id_nodo AND coalesce(ln.loc_carga, false)
LEFT JOIN dump_sites d ON d.id = c.id_descarga
LEFT JOIN nodes dn ON dn.id = d.id_nodo AND coalesce(dn.loc_descarga, false)"""


def dry_tonnes_frame(t: MineTables, extra=()) -> DataFrame:
    """Live cycles with a (non-null) tonnage factor, and the dry tonnes it gives."""
    cyc = core.live_cycles(t, ["id_factor", "tonelajevims", *extra])
    factors = t.tonnage_factors.filter(F.col("factor").isNotNull()).select(
        F.col("id").alias("id_factor"), F.col("id_zona").alias("zone"), "factor")
    return cyc.join(factors, "id_factor").withColumn("dry_tonnes", M.dry_tonnes("tonelajevims", "factor"))


def cycle_dry_tonnes(t: MineTables) -> DataFrame:
    """Dry tonnes per live cycle; a cycle without a (non-null) factor is rejected."""
    return dry_tonnes_frame(t).select("cycle_id", F.col("zone").cast("bigint"), F.col("factor").cast("bigint"),
                                      "dry_tonnes")


CYCLE_DRY_TONNES_SQL = with_ctes(LIVE_CYCLES) + """
SELECT c.id AS cycle_id, f.id_zona AS zone, f.factor,
       (c.tonelajevims / 10.0) * (f.factor / 1000.0) AS dry_tonnes
FROM live_cycles c JOIN tonnage_factors f ON f.id = c.id_factor
WHERE f.factor IS NOT NULL"""


def shift_extract(cycles: DataFrame, shift_value: int) -> DataFrame:
    """The cycles of one shift: loaded and dumped in that shift, tagged with it."""
    return (cycles.filter((F.col("load_shift") == shift_value) & (F.col("dump_shift") == shift_value))
            .select("cycle_id", F.lit(shift_value).cast("bigint").alias("shift_id"),
                    F.col("load_shift_name").alias("shift_name")))


def shift_cycles(t: MineTables) -> DataFrame:
    """Live cycles tagged by shift: one extract per shift value, then their union.

    A cycle that crosses shifts, or whose shift row is missing or deleted,
    is in no extract.  The shift values are read from the (fixed, tiny)
    shift dimension.
    """
    shifts = live_rows(t.shifts)
    cyc = core.live_cycles(t, ["id_turnocarga", "id_turnodescarga"])
    ls = shifts.select(F.col("id").alias("id_turnocarga"), F.col("id_turnos").alias("load_shift"),
                       F.col("nombre").alias("load_shift_name"))
    ds = shifts.select(F.col("id").alias("id_turnodescarga"), F.col("id_turnos").alias("dump_shift"))
    tagged = cyc.join(ls, "id_turnocarga").join(ds, "id_turnodescarga")
    values = sorted({r[0] for r in shifts.select("id_turnos").distinct().collect()})
    out = None
    for v in values:
        part = shift_extract(tagged, v)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return tagged.select("cycle_id", F.col("load_shift").alias("shift_id"),
                             F.col("load_shift_name").alias("shift_name")).limit(0)
    return out


SHIFT_CYCLES_SQL = with_ctes(LIVE_CYCLES) + """
, s AS (SELECT * FROM shifts WHERE tiem_elimin IS NULL)
SELECT c.id AS cycle_id, ls.id_turnos AS shift_id, ls.nombre AS shift_name
FROM live_cycles c JOIN s ls ON ls.id = c.id_turnocarga JOIN s ds ON ds.id = c.id_turnodescarga
WHERE ls.id_turnos = ds.id_turnos"""


def payload_efficiency(t: MineTables) -> DataFrame:
    cyc = core.live_cycles(t, ["tonelajevims", "tonelaje"])
    pt = M.payload_tonnes("tonelajevims")
    return cyc.select("cycle_id", pt.alias("payload_t"),
                      M.payload_efficiency(pt, "tonelaje").alias("efficiency_pct"))


PAYLOAD_EFFICIENCY_SQL = with_ctes(LIVE_CYCLES) + """
SELECT id AS cycle_id, tonelajevims / 10.0 AS payload_t,
       CASE WHEN tonelaje = 0 THEN NULL ELSE (tonelajevims / 10.0) / tonelaje * 100 END AS efficiency_pct
FROM live_cycles"""


def elevation_change(t: MineTables) -> DataFrame:
    cyc = core.with_shovel_record(core.live_cycles(t, ["id_palas", "id_descarga"]), t)
    dump = t.dump_sites.select(F.col("id").alias("id_descarga"), F.col("nivel").alias("_dump_level"))
    load = t.load_sites.select(F.col("id").alias("load_site_id"), F.col("nivel").alias("_load_level"))
    return (cyc.join(dump, "id_descarga", "left").join(load, "load_site_id", "left")
            .select("cycle_id", M.elevation_change("_dump_level", "_load_level").alias("elevation_change")))


ELEVATION_CHANGE_SQL = with_ctes(LIVE_CYCLES, SHOVEL_RECORDS) + """
SELECT c.id AS cycle_id, abs(CAST(d.nivel AS DOUBLE) - CAST(l.nivel AS DOUBLE)) AS elevation_change
FROM live_cycles c LEFT JOIN dump_sites d ON d.id = c.id_descarga
LEFT JOIN shovel_records r ON r.id_palas = c.id_palas
LEFT JOIN load_sites l ON l.id = r.load_site_id"""


def route_profile(t: MineTables) -> DataFrame:
    cyc = core.live_cycles(t, ["efhcargado", "distrealcargado", "efhvacio", "distrealvacio"])
    return cyc.select("cycle_id",
                      M.route_factor("efhcargado", "distrealcargado").alias("loaded_factor"),
                      M.route_factor("efhvacio", "distrealvacio").alias("empty_factor"))


ROUTE_PROFILE_SQL = with_ctes(LIVE_CYCLES) + """
SELECT id AS cycle_id,
  CASE WHEN efhcargado IS NULL OR distrealcargado IS NULL THEN NULL
       WHEN distrealcargado = 0 THEN 0.0 ELSE efhcargado / distrealcargado END AS loaded_factor,
  CASE WHEN efhvacio IS NULL OR distrealvacio IS NULL THEN NULL
       WHEN distrealvacio = 0 THEN 0.0 ELSE efhvacio / distrealvacio END AS empty_factor
FROM live_cycles"""


def fuel_usage(t: MineTables) -> DataFrame:
    cyc = core.live_cycles(t, ["id_equipo", "nivelcombuscargado", "nivelcombusdescargado"])
    tank = core.fleet_table(t).select(F.col("unit_id").alias("id_equipo"),
                                      F.col("capacidadtanque").alias("_tank"))
    load = M.fuel_gallons("nivelcombuscargado", "_tank")
    dump = M.fuel_gallons("nivelcombusdescargado", "_tank")
    return cyc.join(tank, "id_equipo", "left").select(
        "cycle_id", load.alias("gallons_load"), dump.alias("gallons_dump"),
        (load - dump).alias("gallons_used"))


FUEL_USAGE_SQL = with_ctes(LIVE_CYCLES, FLEET_UNITS) + """
SELECT c.id AS cycle_id, c.nivelcombuscargado / 100.0 * u.capacidadtanque AS gallons_load,
       c.nivelcombusdescargado / 100.0 * u.capacidadtanque AS gallons_dump,
       c.nivelcombuscargado / 100.0 * u.capacidadtanque
         - c.nivelcombusdescargado / 100.0 * u.capacidadtanque AS gallons_used
FROM live_cycles c LEFT JOIN fleet_units u ON u.unit_id = c.id_equipo"""


def _loader_bucket(t: MineTables, extra=()) -> DataFrame:
    cyc = core.with_shovel_record(core.live_cycles(t, ["id_palas", "tonelajevims", *extra]), t)
    units = core.fleet_table(t).select(F.col("unit_id").alias("loader_id"),
                                       F.col("capacidad_pes").alias("bucket_t"))
    return cyc.join(units, "loader_id", "left")


def estimate_passes(t: MineTables) -> DataFrame:
    return _loader_bucket(t).select(
        "cycle_id", F.col("bucket_t").cast("double"),
        M.estimate_passes(M.payload_tonnes("tonelajevims"), "bucket_t").alias("estimated"))


ESTIMATE_PASSES_SQL = with_ctes(LIVE_CYCLES, SHOVEL_RECORDS, FLEET_UNITS) + """
SELECT c.id AS cycle_id, u.capacidad_pes AS bucket_t,
       CAST(round_even((c.tonelajevims / 10.0) / nullif(u.capacidad_pes, 0), 0) AS BIGINT) AS estimated
FROM live_cycles c LEFT JOIN shovel_records r ON r.id_palas = c.id_palas
LEFT JOIN fleet_units u ON u.unit_id = r.loader_id"""


def repair_pass_count(t: MineTables, minimum: int = 4) -> DataFrame:
    """Below ``minimum`` passes, substitute payload / bucket capacity rounded half to even."""
    base = _loader_bucket(t, ["id_cargadescarga"])
    pr = core.chosen_pass_rows(t).select("id_cargadescarga", "passes")
    out = base.join(pr, "id_cargadescarga", "left").withColumn(
        "passes", F.coalesce(F.col("passes"), F.lit(0)).cast("int"))
    est = M.estimate_passes(M.payload_tonnes("tonelajevims"), "bucket_t")
    return out.select("cycle_id", "passes",
                      F.when(F.col("passes") >= minimum, F.col("passes").cast("bigint"))
                      .otherwise(est).alias("repaired"))


REPAIR_PASS_COUNT_SQL = with_ctes(LIVE_CYCLES, SHOVEL_RECORDS, FLEET_UNITS, PASS_ROWS,
                                  CYCLE_PASS_FACTS) + """
SELECT c.id AS cycle_id, CAST(f.passes AS INTEGER) AS passes,
       CASE WHEN f.passes >= 4 THEN CAST(f.passes AS BIGINT)
            ELSE CAST(round_even((c.tonelajevims / 10.0) / nullif(u.capacidad_pes, 0), 0) AS BIGINT) END
         AS repaired
FROM live_cycles c JOIN cycle_pass_facts f ON f.cycle_id = c.id
LEFT JOIN shovel_records r ON r.id_palas = c.id_palas
LEFT JOIN fleet_units u ON u.unit_id = r.loader_id"""


def convert_units(t: MineTables) -> DataFrame:
    """The 18 raw measurement columns in tonnes, metres, km/h and kilometres."""
    cycle_cols = [c for c in M.UNIT_DIVISORS if c not in ("ancho", "largo")]
    cyc = core.live_cycles(t, ["id_equipo", *cycle_cols])
    truck = t.equipment.select(F.col("id").alias("id_equipo"), "ancho", "largo")
    return (cyc.join(truck, "id_equipo", "left").withColumns(M.convert_units())
            .select("cycle_id", *M.UNIT_DIVISORS.keys()))


CONVERT_UNITS_SQL = with_ctes(LIVE_CYCLES) + """
SELECT c.id AS cycle_id, tonelajevims / 10.0 AS tonelajevims, tonelajevimsretain / 10.0 AS tonelajevimsretain,
  tonelajevvanterior / 10.0 AS tonelajevvanterior, tonelajevvposterior / 10.0 AS tonelajevvposterior,
  efhcargado / 100.0 AS efhcargado, efhvacio / 100.0 AS efhvacio,
  distrealcargado / 100.0 AS distrealcargado, distrealvacio / 100.0 AS distrealvacio,
  coorzniveldescarga / 100.0 AS coorzniveldescarga, e.ancho / 100.0 AS ancho, e.largo / 100.0 AS largo,
  velocidadvimscargado / 1000.0 AS velocidadvimscargado, velocidadvimsvacio / 1000.0 AS velocidadvimsvacio,
  velocidadgpscargado / 1000.0 AS velocidadgpscargado, velocidadgpsvacio / 1000.0 AS velocidadgpsvacio,
  coorxdesc / 100000.0 AS coorxdesc, coorydesc / 100000.0 AS coorydesc, coorzdesc / 100000.0 AS coorzdesc
FROM live_cycles c LEFT JOIN equipment e ON e.id = c.id_equipo"""


def round_block_tonnage(t: MineTables) -> DataFrame:
    return t.dig_blocks.select(F.col("id").alias("block_id"),
                               M.round_half_even(F.col("tonelaje_inicial").cast("double"), 1)
                               .alias("block_tonnes"))


ROUND_BLOCK_TONNAGE_SQL = """
SELECT id AS block_id, round_even(CAST(tonelaje_inicial AS DOUBLE) * 10, 0) / 10 AS block_tonnes
FROM dig_blocks"""


def block_origin(t: MineTables) -> DataFrame:
    parts = P.split_block_name("nombre")
    return t.dig_blocks.select(F.col("id").alias("block_id"),
                               *[c.alias(n) for n, c in parts.items()],
                               P.classify_origin(parts["block"]).alias("origin"))


BLOCK_ORIGIN_SQL = """
WITH p AS (
  SELECT id AS block_id, nombre,
    CASE WHEN nombre IS NULL THEN NULL ELSE string_split(nombre, '-') END AS s
  FROM dig_blocks
), q AS (
  SELECT block_id, s[1] AS pit, s[2] AS zone, s[3] AS level, s[4] AS block,
         CASE WHEN len(s) >= 5 THEN array_to_string(s[5:], '-') END AS material
  FROM p
)
SELECT block_id, pit, zone, level, block, material,
  CASE WHEN starts_with(block, 'OX') THEN 'OXI'
       WHEN starts_with(block, 'SU') THEN 'SUL'
       WHEN starts_with(block, 'DE') OR starts_with(block, 'RI') OR starts_with(block, 'na') THEN 'NoDefinido'
       WHEN regexp_matches(block, '^[0-9]') THEN 'TAJ'
       ELSE 'NoDefinido' END AS origin
FROM q"""


def exclude_origins(t: MineTables, excluded=("DES",)) -> DataFrame:
    """Valid loads minus those whose dig-block origin is excluded (null origin is kept)."""
    vl = core.valid_loads_frame(t)
    parts = P.split_block_name("nombre")
    origins = t.dig_blocks.select(F.col("id").alias("block_id"),
                                  P.classify_origin(parts["block"]).alias("origin"))
    out = vl.join(origins, "block_id", "left")
    return out.filter(~F.coalesce(F.col("origin").isin(list(excluded)), F.lit(False))) \
        .select("cycle_id", "origin")


_ORIGIN_SQL = """
, origins AS (
  SELECT id AS block_id,
    CASE WHEN starts_with(b, 'OX') THEN 'OXI' WHEN starts_with(b, 'SU') THEN 'SUL'
         WHEN starts_with(b, 'DE') OR starts_with(b, 'RI') OR starts_with(b, 'na') THEN 'NoDefinido'
         WHEN regexp_matches(b, '^[0-9]') THEN 'TAJ' ELSE 'NoDefinido' END AS origin
  FROM (SELECT id, string_split(nombre, '-')[4] AS b FROM dig_blocks)
)"""

EXCLUDE_ORIGINS_SQL = with_ctes(LIVE_CYCLES, SHOVEL_RECORDS, FLEET_UNITS, PASS_ROWS, CYCLE_PASS_FACTS,
                                VALID_LOADS) + _ORIGIN_SQL + """
SELECT v.cycle_id, o.origin
FROM valid_loads v JOIN live_cycles c ON c.id = v.cycle_id
LEFT JOIN shovel_records r ON r.id_palas = c.id_palas
LEFT JOIN origins o ON o.block_id = r.block_id
WHERE o.origin IS NULL OR o.origin NOT IN ('DES')"""


def exclude_origins_report(t: MineTables, excluded=("DES",)) -> DataFrame:
    """Valid loads, passes and pass tonnes per dig-block origin, and whether the origin is excluded.

    Shows what an exclusion list would remove before it is applied; the
    per-load rows combine map-side, one partial row per origin and task.
    """
    vl = core.valid_loads_frame(t)
    parts = P.split_block_name("nombre")
    origins = t.dig_blocks.select(F.col("id").alias("block_id"),
                                  P.classify_origin(parts["block"]).alias("origin"))
    return (vl.join(origins, "block_id", "left")
            .groupBy("origin")
            .agg(F.count(F.lit(1)).alias("loads"), F.sum("passes").cast("bigint").alias("passes"),
                 F.sum("pass_tonnes").alias("pass_tonnes"))
            .withColumn("excluded", F.coalesce(F.col("origin").isin(list(excluded)), F.lit(False))))


EXCLUDE_ORIGINS_REPORT_SQL = with_ctes(LIVE_CYCLES, SHOVEL_RECORDS, FLEET_UNITS, PASS_ROWS, CYCLE_PASS_FACTS,
                                       VALID_LOADS) + _ORIGIN_SQL + """
SELECT o.origin, count(*) AS loads, CAST(sum(v.passes) AS BIGINT) AS passes, sum(v.pass_tonnes) AS pass_tonnes,
       coalesce(o.origin IN ('DES'), false) AS excluded
FROM valid_loads v JOIN live_cycles c ON c.id = v.cycle_id
LEFT JOIN shovel_records r ON r.id_palas = c.id_palas
LEFT JOIN origins o ON o.block_id = r.block_id
GROUP BY o.origin"""


def reconcile_loader_state(t: MineTables) -> DataFrame:
    """A delayed loader that still loaded counts as READY; keep only READY cycles."""
    cyc = core.with_shovel_record(core.live_cycles(t, ["id_palas", "id_cargadescarga"]), t)
    pr = core.chosen_pass_rows(t).select("id_cargadescarga", "passes")
    latest = core.unit_latest_state_frame(t).select(F.col("unit_id").alias("loader_id"),
                                                    F.col("primary_name").alias("_state"))
    out = (cyc.join(pr, "id_cargadescarga", "left")
           .withColumn("passes", F.coalesce(F.col("passes"), F.lit(0)).cast("int"))
           .join(latest, "loader_id", "left"))
    state = F.when((F.col("_state") == "DELAY") & (F.col("passes") != 0), F.lit(core.READY)) \
        .otherwise(F.col("_state"))
    return out.filter(state == core.READY).select("cycle_id", "loader_id", "passes")


RECONCILE_LOADER_STATE_SQL = with_ctes(LIVE_CYCLES, SHOVEL_RECORDS, PASS_ROWS, CYCLE_PASS_FACTS,
                                       STATE_CODES) + """
, latest AS (
  SELECT e.id_equipo AS unit_id, e.id_detal_estado AS code
  FROM equipment_states e
  JOIN (SELECT id_equipo, arg_max(id, (tiempo_inicio, id)) AS sid FROM equipment_states
        WHERE tiem_elimin IS NULL AND tiempo_inicio IS NOT NULL AND id_equipo IS NOT NULL
        GROUP BY id_equipo) l ON l.sid = e.id
)
SELECT c.id AS cycle_id, r.loader_id, CAST(f.passes AS INTEGER) AS passes
FROM live_cycles c JOIN cycle_pass_facts f ON f.cycle_id = c.id
LEFT JOIN shovel_records r ON r.id_palas = c.id_palas
LEFT JOIN latest l ON l.unit_id = r.loader_id
LEFT JOIN state_codes sc ON sc.id_detal_estado = l.code
WHERE (CASE WHEN sc.primary_name = 'DELAY' AND f.passes <> 0 THEN 'READY' ELSE sc.primary_name END) = 'READY'"""


def state_names(t: MineTables) -> DataFrame:
    return core.state_names_frame(t)


STATE_NAMES_SQL = """
SELECT e.id AS state_id, e.id_equipo AS unit_id, e.id_detal_estado, e.tiempo_inicio AS started,
       d.nombre AS detail_name, s.nombre AS secondary_name, p.nombre AS primary_name
FROM equipment_states e
LEFT JOIN state_catalog d ON d.id_detal_estado = e.id_detal_estado
LEFT JOIN state_catalog s ON s.id = d.id_tipo_estad
LEFT JOIN state_catalog p ON p.id = s.id_tipo_estad
WHERE e.tiem_elimin IS NULL"""


def unit_latest_state(t: MineTables) -> DataFrame:
    return core.unit_latest_state_frame(t)


UNIT_LATEST_STATE_SQL = with_ctes(STATE_CODES) + """
, latest AS (
  SELECT id_equipo AS unit_id, arg_max(id, (tiempo_inicio, id)) AS state_id
  FROM equipment_states WHERE tiem_elimin IS NULL AND tiempo_inicio IS NOT NULL AND id_equipo IS NOT NULL
  GROUP BY id_equipo
)
SELECT l.unit_id, l.state_id, e.id_detal_estado, e.tiempo_inicio AS started,
       sc.detail_name, sc.secondary_name, sc.primary_name
FROM latest l JOIN equipment_states e ON e.id = l.state_id
LEFT JOIN state_codes sc ON sc.id_detal_estado = e.id_detal_estado"""
