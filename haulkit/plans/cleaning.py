"""Cleaning and profiling jobs over the cycle table and its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.functions import parsing as P
from haulkit.functions.measures import payload_tonnes
from haulkit.functions.timestamps import parse_site_time, seconds_between, shift_millis, site_local_time
from haulkit.operators import profiling as prof
from haulkit.operators.ordered import fill_forward
from haulkit.plans import core
from haulkit.plans.sql_common import LIVE_CYCLES, PASS_ROWS, CYCLE_PASS_FACTS, with_ctes
from haulkit.session import stored
from haulkit.sources import schemas
from haulkit.sources.tables import PHASE_COLUMNS, SOURCE_TABLES, MineTables

# Width of the row-key ranges the global fill works in; each range is one
# window partition, so no task sees more than this many cycles.
FILL_BUCKET_IDS = 1 << 16


def null_profile(t: MineTables) -> DataFrame:
    return prof.null_profile(t.haul_cycles)


def null_profile_sql(columns: list[tuple[str, str]]) -> str:
    """Reference SQL for the null profile given the table's (name, type) pairs."""
    parts = []
    for name, typ in columns:
        cond = f"{name} IS NULL" + (f" OR isnan({name})" if typ.upper() in ("DOUBLE", "FLOAT") else "")
        parts.append(f"SELECT '{name}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS null_count, "
                     f"100.0 * count(*) FILTER (WHERE {cond}) / count(*) AS null_pct FROM haul_cycles")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = null_profile_sql(schemas.columns("haul_cycles"))
SPARSE_COLUMNS_SQL = f"SELECT column_name, null_pct FROM ({NULL_PROFILE_SQL}) WHERE null_pct > 80"


def sparse_columns(t: MineTables, max_null_pct: float = 80.0) -> DataFrame:
    return prof.sparse_columns(t.haul_cycles, max_null_pct)


IMPUTED_COLUMNS = ("tipodescargaidentifier", "has_block")


def impute_modes(t: MineTables) -> DataFrame:
    """Discharge type and block flag with nulls replaced by each column's mode."""
    cyc = core.live_cycles(t, ["id_cargadescarga", "tipodescargaidentifier"])
    rows = cyc.join(core.chosen_pass_rows(t).select("id_cargadescarga", "has_block"),
                    "id_cargadescarga", "left").select("cycle_id", *IMPUTED_COLUMNS)
    rows = stored(rows, "mode-rows")
    modes = prof.mode_values(rows, IMPUTED_COLUMNS)
    return rows.select("cycle_id", *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c)
                                     for c in IMPUTED_COLUMNS])


IMPUTE_MODES_SQL = with_ctes(LIVE_CYCLES, PASS_ROWS) + """
, r AS (SELECT c.id AS cycle_id, c.tipodescargaidentifier, p.has_block
        FROM live_cycles c LEFT JOIN pass_rows p USING (id_cargadescarga)),
m1 AS (SELECT tipodescargaidentifier AS v FROM r WHERE tipodescargaidentifier IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
m2 AS (SELECT has_block AS v FROM r WHERE has_block IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT cycle_id, coalesce(tipodescargaidentifier, (SELECT v FROM m1)) AS tipodescargaidentifier,
       coalesce(has_block, (SELECT v FROM m2)) AS has_block
FROM r"""


def dedup_cycles(t: MineTables) -> DataFrame:
    """Every distinct row of the cycle table once (nulls equal nulls)."""
    return t.haul_cycles.distinct()


DEDUP_CYCLES_SQL = "SELECT DISTINCT * FROM haul_cycles"

SCALAR_SENSOR_COLUMNS = ("id_palas", "id_cargadescarga", "angulo_giro_promedio", "has_block",
                         "tiem_elimin")


def dedup_scalar_columns(t: MineTables) -> DataFrame:
    """One pass-sensor row per combination of its scalar columns: the lowest id."""
    ps = t.pass_sensors
    best = ps.groupBy(*SCALAR_SENSOR_COLUMNS).agg(
        F.min(F.struct("id", F.size("tonelaje").alias("n"))).alias("_k"))
    return best.select(F.col("_k.id").alias("id"), "id_cargadescarga",
                       F.when(F.col("_k.n") >= 0, F.col("_k.n")).cast("int").alias("n_tonelaje"))


DEDUP_SCALAR_COLUMNS_SQL = """
SELECT arg_min(id, id) AS id, id_cargadescarga, CAST(len(arg_min(tonelaje, id)) AS INTEGER) AS n_tonelaje
FROM pass_sensors
GROUP BY id_palas, id_cargadescarga, angulo_giro_promedio, has_block, tiem_elimin"""


def fill_cycle_timestamps(t: MineTables, step_seconds: float = 3.0) -> DataFrame:
    """Phase timestamps filled with the last earlier valid value + 3 s, in cycle-id order."""
    cyc = core.live_cycles(t, PHASE_COLUMNS)
    return fill_forward(cyc, order=["cycle_id"],
                        bucket=F.floor(F.col("cycle_id") / F.lit(FILL_BUCKET_IDS)),
                        columns=PHASE_COLUMNS, step_seconds=step_seconds) \
        .select("cycle_id", *PHASE_COLUMNS)


def _fill_sql() -> str:
    cols = ",\n  ".join(
        f"CASE WHEN {c} IS NOT NULL THEN {c} ELSE last_value({c} IGNORE NULLS) OVER w + INTERVAL 3 SECOND END AS {c}"
        for c in PHASE_COLUMNS)
    return with_ctes(LIVE_CYCLES) + f"""
SELECT id AS cycle_id,
  {cols}
FROM live_cycles
WINDOW w AS (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


FILL_CYCLE_TIMESTAMPS_SQL = _fill_sql()


def offset_cycle_times(t: MineTables, millis: int = 999) -> DataFrame:
    """Every phase timestamp of live cycles moved forward by ``millis`` ms."""
    cyc = core.live_cycles(t, PHASE_COLUMNS)
    return cyc.select("cycle_id", *[shift_millis(c, millis).alias(c) for c in PHASE_COLUMNS])


OFFSET_CYCLE_TIMES_SQL = with_ctes(LIVE_CYCLES) + "SELECT id AS cycle_id, " + ", ".join(
    f"{c} + INTERVAL 999 MILLISECOND AS {c}" for c in PHASE_COLUMNS) + " FROM live_cycles"


def cycle_local_times(t: MineTables) -> DataFrame:
    """Arrival, load start and haul start as site wall-clock readings."""
    cyc = core.live_cycles(t, ["tiem_llegada", "tiem_carga", "tiem_acarreo"])
    return cyc.select("cycle_id", site_local_time("tiem_llegada").alias("arrival_local"),
                      site_local_time("tiem_carga").alias("load_start_local"),
                      site_local_time("tiem_acarreo").alias("haul_start_local"))


CYCLE_LOCAL_TIMES_SQL = with_ctes(LIVE_CYCLES) + """
SELECT id AS cycle_id,
  CAST(timezone('UTC', tiem_llegada) - INTERVAL 5 HOUR AS TIMESTAMP) AS arrival_local,
  CAST(timezone('UTC', tiem_carga) - INTERVAL 5 HOUR AS TIMESTAMP) AS load_start_local,
  CAST(timezone('UTC', tiem_acarreo) - INTERVAL 5 HOUR AS TIMESTAMP) AS haul_start_local
FROM live_cycles"""


def replace_void_token(t: MineTables, token: str = "void", replacement: str = "") -> DataFrame:
    """Whole-cell ``void`` becomes an empty string in the free-text site columns."""
    hc = t.haul_cycles
    return hc.select("id", *[F.when(F.col(c) == token, F.lit(replacement)).otherwise(F.col(c)).alias(c)
                             for c in ("dumpreal", "loadreal")])


REPLACE_VOID_TOKEN_SQL = """
SELECT id, CASE WHEN dumpreal = 'void' THEN '' ELSE dumpreal END AS dumpreal,
       CASE WHEN loadreal = 'void' THEN '' ELSE loadreal END AS loadreal
FROM haul_cycles"""


def _load_measures():
    return {"load_seconds": seconds_between("tiem_carga", "tiem_acarreo"),
            "payload_t": payload_tonnes("tonelajevims")}


def quartiles(t: MineTables) -> DataFrame:
    cyc = core.live_cycles(t, ["tiem_carga", "tiem_acarreo", "tonelajevims"])
    return prof.exact_quartiles(cyc, _load_measures())


QUARTILES_SQL = with_ctes(LIVE_CYCLES) + """
, m AS (
  SELECT 'load_seconds' AS measure, (epoch_us(tiem_acarreo) - epoch_us(tiem_carga)) / 1e6 AS v FROM live_cycles
  UNION ALL SELECT 'payload_t', tonelajevims / 10.0 FROM live_cycles
)
SELECT measure, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM m WHERE v IS NOT NULL GROUP BY measure"""


def approx_quartiles(t: MineTables, accuracy: int = 10_000) -> DataFrame:
    cyc = core.live_cycles(t, ["tiem_carga", "tiem_acarreo", "tonelajevims"])
    return prof.approx_quartiles(cyc, _load_measures(), accuracy)


def clip_load_seconds(t: MineTables, k: float = 1.5) -> DataFrame:
    """Load seconds clipped to rounded IQR fences; every row is kept."""
    cyc = stored(core.live_cycles(t, ["tiem_carga", "tiem_acarreo"]).select(
        "cycle_id", seconds_between("tiem_carga", "tiem_acarreo").alias("load_seconds")), "load-seconds")
    q = prof.exact_quartiles(cyc, {"load_seconds": F.col("load_seconds")}).first()
    lower, upper = prof.iqr_fences(q["q1"], q["q3"], k)
    return cyc.select("cycle_id", "load_seconds",
                      prof.clip(F.col("load_seconds"), lower, upper).alias("clipped"))


CLIP_LOAD_SECONDS_SQL = with_ctes(LIVE_CYCLES) + """
, s AS (SELECT id AS cycle_id, (epoch_us(tiem_acarreo) - epoch_us(tiem_carga)) / 1e6 AS load_seconds FROM live_cycles),
q AS (SELECT quantile_cont(load_seconds, 0.25) AS q1, quantile_cont(load_seconds, 0.75) AS q3 FROM s),
f AS (SELECT round_even(q1 - 1.5 * (q3 - q1), 0) AS lo, round_even(q3 + 1.5 * (q3 - q1), 0) AS hi FROM q)
SELECT cycle_id, load_seconds, CASE WHEN load_seconds IS NULL THEN NULL ELSE least(greatest(load_seconds, lo), hi) END AS clipped
FROM s, f"""

ZERO_FILLED = ("tonelajevims", "nivelcombuscargado", "nivelcombusdescargado", "velocidadvimscargado",
               "distrealcargado", "efhcargado")


def fill_zero(t: MineTables) -> DataFrame:
    """Null numeric measures become 0 and the operator flag false; NaN, text and times stay."""
    cyc = core.live_cycles(t, [*ZERO_FILLED, "yn_operador", "dumpreal", "tiem_carga"])
    filled = {c: F.coalesce(c, F.lit(0.0)) for c in ZERO_FILLED}
    return cyc.withColumns({**filled, "yn_operador": F.coalesce("yn_operador", F.lit(False))}) \
        .select("cycle_id", *ZERO_FILLED, "yn_operador", "dumpreal", "tiem_carga")


FILL_ZERO_SQL = with_ctes(LIVE_CYCLES) + "SELECT id AS cycle_id, " + ", ".join(
    f"coalesce({c}, 0.0) AS {c}" for c in ZERO_FILLED) + \
    ", coalesce(yn_operador, false) AS yn_operador, dumpreal, tiem_carga FROM live_cycles"


def distinct_locations(t: MineTables) -> DataFrame:
    return t.equipment_states.select(F.col("tipoubicacionsupervisor").alias("value")).distinct()


DISTINCT_LOCATIONS_SQL = "SELECT DISTINCT tipoubicacionsupervisor AS value FROM equipment_states"


def pass_count_distribution(t: MineTables) -> DataFrame:
    facts = core.cycle_pass_facts_frame(t)
    return facts.groupBy("passes").agg(F.count(F.lit(1)).alias("cycles"))


PASS_COUNT_DISTRIBUTION_SQL = with_ctes(LIVE_CYCLES, PASS_ROWS, CYCLE_PASS_FACTS) + """
SELECT CAST(passes AS INTEGER) AS passes, count(*) AS cycles FROM cycle_pass_facts GROUP BY passes"""


def table_summary(t: MineTables) -> DataFrame:
    """Row and column counts of every source table (one small job per table, unioned)."""
    parts = [t.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count", F.lit(len(t.table(n).columns)).alias("column_count"))
        for n in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"CAST({len(schemas.columns(name))} AS INTEGER) AS column_count FROM {name}"
    for name in SOURCE_TABLES)


# ---------------------------------------------------------------------------
# Text-encoded extracts: the jobs below take a DataFrame of text columns as
# written to text files and bring the values back to typed columns.

def parse_load_start_text(text: DataFrame, column: str = "load_start_text") -> DataFrame:
    """``cycle_id`` and the parsed load start; each value is parsed on its own."""
    return text.select("cycle_id", parse_site_time(F.col(column)).alias("load_start"))


def cast_text_columns(text: DataFrame) -> DataFrame:
    """Text columns back to bigint, double and boolean; bad or empty text gives null."""
    return text.select(
        "cycle_id",
        P.parse_integral(F.col("truck_text")).alias("truck_id"),
        F.col("payload_text").try_cast("double").alias("payload"),
        P.parse_flag(F.col("flag_text")).alias("flag"))


def parse_pass_lists(text: DataFrame, column: str = "tonelaje_text") -> DataFrame:
    """Bracketed pass-tonnage text to a pass count and pass tonnes per row."""
    arr = P.parse_number_list(F.col(column))
    return text.select("id", P.count_elements(arr).cast("int").alias("passes"),
                       P.pass_tonnes(arr).alias("pass_tonnes"))


def encode_flags(text: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Text flags as 1 or 0, whatever their case and padding; missing ones take the most frequent value.

    A tie counts as false.  A column without any flag stays null.
    """
    plain = {c: P.parse_flag(F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))) for c in columns}
    flags = text.withColumns(plain)
    modes = prof.mode_values(flags, columns)
    return flags.withColumns({c: F.coalesce(c, F.lit(modes[c])).cast("int") for c in columns})
