import os
import tempfile

import pytest

from haulkit.operators.ranking import preview, sort_by_time, top_k


def test_sort_preview_top_k(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(3, None, 1.0), (1, t0, 5.0), (2, t0, 5.0), (4, t0 - dt.timedelta(1), 2.0)],
                               "id long, t timestamp, s double")
    assert [r.id for r in sort_by_time(df, "t", "id").collect()] == [4, 1, 2, 3]
    assert [r.id for r in preview(df, 2, ["id"]).collect()] == [1, 2]
    assert [r.id for r in top_k(df, "s", 3, "id").collect()] == [1, 2, 4]
