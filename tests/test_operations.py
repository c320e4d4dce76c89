import os

import pytest

from haulkit import jobs
from haulkit.operators.merging import create_versioned_table, merge_batch, read_versions


def test_merging_keeps_deletions_and_ignores_replays(spark, tmp_path):
    path, columns = str(tmp_path / "table"), "key long, version long, gone boolean"
    batches = [spark.createDataFrame(rows, columns) for rows in (
        [(1, 1, False), (2, 2, False), (5_000_000, 3, False)], [(1, 4, True), (1, 4, True)], [(2, 5, None), (3, 6, False)])]
    create_versioned_table(spark, path, batches[0].schema)
    for batch in (0, 1, 0, 2, 1, 2):
        merge_batch(path, batches[batch], "key", "version")
    held = {(r.key, r.version, r.gone) for r in read_versions(spark, path, batches[0].schema).collect()}
    assert held == {(1, 4, True), (2, 5, None), (3, 6, False), (5_000_000, 3, False)}


def test_backtest_uses_earlier_months_only(spark, sf001):
    rows = jobs.backtest_pass_model(spark, sf001).orderBy("month").collect()
    assert len(rows) > 3
    for before, r in zip(rows, rows[1:]):
        assert r.train_rows == before.train_rows + before.test_rows
    assert all(r.rmse >= r.mae >= 0 and r.baseline_rmse >= 0 for r in rows)
