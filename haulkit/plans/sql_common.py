"""Reference SQL fragments (DuckDB dialect) shared by the jobs' reference queries.

The reference queries state what a job returns in plain SQL over the raw
tables registered as views under their own names; tests run them in DuckDB
and compare with the Spark jobs.
"""

LIVE_CYCLES = """
live_cycles AS (
  SELECT DISTINCT ON (id) * FROM haul_cycles WHERE tiem_elimin IS NULL
)"""

SHOVEL_RECORDS = """
shovel_records AS (
  SELECT id_palas, id AS record_id, id_equipo AS loader_id, id_locacion AS load_site_id,
         id_poligono AS block_id, cola, isspot
  FROM shovel_loads s
  WHERE id = (SELECT max(id) FROM shovel_loads s2 WHERE s2.id_palas = s.id_palas)
    AND tiem_elimin IS NULL
)"""

FLEET_UNITS = """
fleet_units AS (
  SELECT u.id AS unit_id, u.nombre AS unit_name, s.id AS sub_fleet_id, s.nombre AS sub_fleet_name,
         r.id AS root_id, r.nombre AS root_name, u.capacidad_vol, u.capacidad_pes, u.capacidadtanque
  FROM equipment u
  JOIN equipment s ON s.id = u.id_flota AND s.tiem_elimin IS NULL
  JOIN equipment r ON r.id = s.id_flota AND r.id_flota = 0 AND r.tiem_elimin IS NULL
  WHERE u.tiem_elimin IS NULL AND NOT u.isflota AND u.id_flota <> 0
)"""

PASS_ROWS = """
pass_rows AS (
  SELECT id_cargadescarga, id AS pass_row_id,
         coalesce(len(coord_x), 0) AS passes,
         coalesce(list_sum(list_filter(tonelaje, lambda x: x IS NOT NULL)), 0.0) / 10.0 AS pass_tonnes,
         has_block
  FROM (SELECT *, row_number() OVER (PARTITION BY id_cargadescarga ORDER BY id DESC) AS rn
        FROM pass_sensors WHERE tiem_elimin IS NULL)
  WHERE rn = 1
)"""

CYCLE_PASS_FACTS = """
cycle_pass_facts AS (
  SELECT c.id AS cycle_id, p.pass_row_id, coalesce(p.passes, 0) AS passes,
         coalesce(p.pass_tonnes, 0.0) AS pass_tonnes
  FROM live_cycles c LEFT JOIN pass_rows p USING (id_cargadescarga)
)"""

VALID_LOADS = """
valid_loads AS (
  SELECT c.id AS cycle_id, r.loader_id, f.passes, f.pass_tonnes,
         c.tonelajevims / 10.0 AS payload_t, u.capacidad_pes AS bucket_t
  FROM live_cycles c
  JOIN cycle_pass_facts f ON f.cycle_id = c.id
  LEFT JOIN shovel_records r ON r.id_palas = c.id_palas
  LEFT JOIN fleet_units u ON u.unit_id = r.loader_id
  WHERE c.tonelajevims / 10.0 > 150 AND f.pass_tonnes BETWEEN 180 AND 400
    AND f.passes >= 4 AND u.capacidad_pes <> 0
)"""

STATE_CODES = """
state_codes AS (
  SELECT id_detal_estado, detail_name, secondary_name, primary_name, is_ready FROM (
    SELECT d.id_detal_estado, d.nombre AS detail_name, s.nombre AS secondary_name, p.nombre AS primary_name,
           row_number() OVER (PARTITION BY d.id_detal_estado ORDER BY d.id) AS rn,
           bool_or(coalesce(p.nombre = 'READY', false)) OVER (PARTITION BY d.id_detal_estado) AS is_ready
    FROM state_catalog d
    LEFT JOIN state_catalog s ON s.id = d.id_tipo_estad
    LEFT JOIN state_catalog p ON p.id = s.id_tipo_estad)
  WHERE rn = 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
