import pytest
from pyspark.sql import functions as F

from haulkit import jobs
from haulkit.plans import cleaning as C
from tests.oracle import check_against_sql, duck

CASES = [
    ("impute_modes", C.IMPUTE_MODES_SQL, ["cycle_id"]),
    ("dedup_cycles", C.DEDUP_CYCLES_SQL, ["id", "tiem_elimin", "tiem_llegada", "tonelajevims"]),
    ("dedup_scalar_columns", C.DEDUP_SCALAR_COLUMNS_SQL, ["id"]),
    ("fill_cycle_timestamps", C.FILL_CYCLE_TIMESTAMPS_SQL, ["cycle_id"]),
    ("offset_cycle_times", C.OFFSET_CYCLE_TIMES_SQL, ["cycle_id"]),
    ("cycle_local_times", C.CYCLE_LOCAL_TIMES_SQL, ["cycle_id"]),
    ("replace_void_token", C.REPLACE_VOID_TOKEN_SQL, ["id", "dumpreal", "loadreal"]),
    ("quartiles", C.QUARTILES_SQL, ["measure"]),
    ("clip_load_seconds", C.CLIP_LOAD_SECONDS_SQL, ["cycle_id"]),
    ("fill_zero", C.FILL_ZERO_SQL, ["cycle_id"]),
    ("distinct_locations", C.DISTINCT_LOCATIONS_SQL, ["value"]),
    ("pass_count_distribution", C.PASS_COUNT_DISTRIBUTION_SQL, ["passes"]),
    ("table_summary", C.TABLE_SUMMARY_SQL, ["table_name"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    check_against_sql(getattr(jobs, name)(spark, sf001), sql, sf001, key)


def _null_sql(tables_dir):
    cols = duck(tables_dir).execute("DESCRIBE SELECT * FROM haul_cycles").fetchall()
    return C.null_profile_sql([(c[0], c[1]) for c in cols])


def test_null_profile(spark, sf001):
    check_against_sql(jobs.null_profile(spark, sf001), _null_sql(sf001), sf001, ["column_name"])


def test_sparse_columns(spark, sf001):
    sql = f"SELECT column_name, null_pct FROM ({_null_sql(sf001)}) WHERE null_pct > 80"
    check_against_sql(jobs.sparse_columns(spark, sf001), sql, sf001, ["column_name"])


def test_table_summary(spark, sf001):
    got = {r.table_name: (r.row_count, r.column_count) for r in jobs.table_summary(spark, sf001).collect()}
    con = duck(sf001)
    for name, (rows, cols) in got.items():
        assert rows == con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        assert cols == len(con.execute(f"DESCRIBE SELECT * FROM {name}").fetchall())


def test_approx_quartiles_within_rank_error(spark, sf001):
    exact = {r.measure: r for r in jobs.quartiles(spark, sf001).collect()}
    approx = {r.measure: r for r in jobs.approx_quartiles(spark, sf001).collect()}
    assert set(exact) == set(approx) == {"load_seconds", "payload_t"}
    con = duck(sf001)
    values = {
        "load_seconds": "(epoch_us(tiem_acarreo) - epoch_us(tiem_carga)) / 1e6",
        "payload_t": "tonelajevims / 10.0",
    }
    for m, expr in values.items():
        a = approx[m]
        assert a.n == exact[m].n
        for q, p in ((a.q1, 0.25), (a.q3, 0.75)):
            rank = con.execute(
                f"SELECT count(*) FROM (SELECT DISTINCT ON (id) * FROM haul_cycles WHERE tiem_elimin IS NULL) "
                f"WHERE {expr} <= {q!r}").fetchall()[0][0]
            assert abs(rank - p * a.n) <= 0.01 * a.n


def test_fill_forward_edge_case(spark):
    from haulkit.operators.ordered import fill_forward
    import datetime as dt
    ten = dt.datetime(2024, 1, 1, 10, 0, 0)
    df = spark.createDataFrame([(1, None), (2, ten), (3, None), (4, None)], "k long, t timestamp")
    out = fill_forward(df, ["k"], F.floor(F.col("k") / 2), ["t"], 3.0).orderBy("k").collect()
    assert [r.t for r in out] == [None, ten, ten + dt.timedelta(seconds=3), ten + dt.timedelta(seconds=3)]


def test_clip_edge_case(spark):
    from haulkit.operators import profiling as prof
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    q = prof.exact_quartiles(df, {"v": F.col("v")}).first()
    assert (q.q1, q.q3) == (1.75, 4.75)
    lo, hi = prof.iqr_fences(q.q1, q.q3)
    assert (lo, hi) == (-3.0, 9.0)
    got = [r.c for r in df.select(prof.clip(F.col("v"), lo, hi).alias("c")).collect()]
    assert got == [1.0, 2.0, 3.0, 9.0, None]


@pytest.mark.parametrize("accuracy,max_ranked", [(20, 50), (1000, 5), (10_000, 1_600_000)])
def test_exact_quantiles_against_numpy(spark, accuracy, max_ranked):
    import numpy as np
    from haulkit.operators.profiling import exact_quantiles
    rng = np.random.default_rng(7)
    # A third of the values repeat one hot value; the rest are spread out.
    vals = np.concatenate([np.full(3000, 42.0), rng.normal(40, 15, 6000).round(2)])
    df = spark.createDataFrame([(float(v), float(-v) if v > 0 else None, None) for v in vals],
                               "v double, w double, nothing double").repartition(5)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = exact_quantiles(df, ["v", "w", "nothing"], probs, accuracy=accuracy, max_ranked=max_ranked)
    assert got["nothing"] == (0, dict.fromkeys(probs))
    for name, expected in (("v", vals), ("w", -vals[vals > 0])):
        n, q = got[name]
        assert n == len(expected)
        for p in probs:
            assert abs(q[p] - np.percentile(expected, p * 100)) < 1e-9


def test_quartiles_leave_out_nan(spark):
    from haulkit.operators import profiling as prof
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (float("nan"),), (None,)], "v double")
    exact = prof.exact_quartiles(df, {"v": F.col("v")}).first()
    approx = prof.approx_quartiles(df, {"v": F.col("v")}).first()
    assert (exact.n, exact.q1, exact.q3) == (3, 1.5, 2.5)
    assert (approx.n, approx.q1, approx.q3) == (3, 1.0, 3.0)
