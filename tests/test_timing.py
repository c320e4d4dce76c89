import datetime as dt
from contextlib import contextmanager

import pytest
from haulkit.operators.ordered import global_positions, in_ranges, previous_in_group


@contextmanager
def cut_into(spark, ranges):
    """Sorted rows are cut into this many ranges."""
    settings = {"spark.sql.shuffle.partitions": str(ranges), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("ranges", [1, 13])
def test_loads_of_one_loader_on_one_day_are_spread(spark, ranges):
    start = dt.datetime(2024, 1, 1)
    rows = [(1 if i % 10 else None, i, None if i % 7 == 0 else i, start + dt.timedelta(seconds=i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, i int, v int, t timestamp").repartition(3)
    with cut_into(spark, ranges):
        got = {r.i: r.p for r in previous_in_group(df, "g", ["t", "i"], "v", "p").collect()}
        held = in_ranges(df, ["g", "t", "i"]).groupBy("_range").count().agg({"count": "max"}).first()[0]
        order = {r.i: r.position for r in global_positions(df, ["t", "i"]).collect()}
    want, last = {}, None
    for g, i, v, _ in rows:
        want[i] = last if g else None
        last = v if g else last
    assert got == want and order == {i: i for i in range(2000)}
    assert held <= 2 * 2000 / ranges


def _brute_force(states, points):
    """State in force and cumulative flagged seconds, computed row by row."""
    out = {}
    for pid, unit, t in points:
        if unit is None or t is None:
            out[pid] = (None, None)
            continue
        mine = sorted((s for s in states if s[0] == unit and s[1] is not None), key=lambda s: (s[1], s[2]))
        total, in_force = 0.0, None
        for i, (u, st, sid, flag) in enumerate(mine):
            if st > t:
                break
            in_force = sid
            end = mine[i + 1][1] if i + 1 < len(mine) else None
            stop = t if end is None or end > t else end
            if flag:
                total += (stop - st).total_seconds()
        out[pid] = (in_force, total)
    return out
