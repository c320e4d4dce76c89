import os
import tempfile

from pyspark.sql import functions as F

from haulkit import jobs
from haulkit.plans import features as FT
from haulkit.plans.core import cycle_pass_facts_frame
from haulkit.plans.modelling import save_linear_model
from haulkit.sources.tables import MineTables
from haulkit.streaming import cycles as S
from tests.oracle import assert_frames_match


def test_stream_encode_scale_equals_batch(spark, sf001):
    got = jobs.stream_encode_scale(spark, sf001).toPandas()
    batch_ohe = jobs.one_hot_apply(spark, sf001).toPandas()
    batch_scaled = jobs.min_max_scale(spark, sf001).toPandas()
    want = batch_ohe.merge(batch_scaled, on="cycle_id")
    assert_frames_match(got, want[got.columns], ["cycle_id"])


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    work = tempfile.mkdtemp(prefix="haulkit-stream-")
    out, ckpt = f"{work}/rows", f"{work}/checkpoint"
    S.encode_scale_stream(spark, sf001, out, ckpt)
    first = spark.read.parquet(out).count()
    S.encode_scale_stream(spark, sf001, out, ckpt)
    again = spark.read.parquet(out)
    assert again.count() == first
    assert again.select("cycle_id").distinct().count() == first
    assert first == FT.training_rows(MineTables(spark, sf001)).count()


def test_stream_scores_equal_batch(spark, sf001):
    got = jobs.stream_score_cycles(spark, sf001).toPandas()
    want = jobs.score_batch(spark, sf001).toPandas()
    assert_frames_match(got, want, ["cycle_id"])


def test_restarted_stream_keeps_its_scale(spark, sf001, tmp_path):
    """Later cycles take ten hours longer to load: made up for the test."""
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(sf001):
        if name != "haul_cycles.parquet":
            os.symlink(os.path.join(sf001, name), tables / name)
    cycles = spark.read.parquet(f"{sf001}/haul_cycles.parquet")
    slow = F.col("tiem_acarreo") + F.expr("interval 10 hours")
    for part in (cycles.filter("id % 2 = 0"), cycles.filter("id % 2 = 1").withColumn("tiem_acarreo", slow)):
        part.coalesce(1).write.mode("append").parquet(str(tables / "haul_cycles.parquet"))
        S.encode_scale_stream(spark, str(tables), str(tmp_path / "rows"), str(tmp_path / "checkpoint"))
    longest = spark.read.parquet(str(tmp_path / "rows")).groupBy(F.col("cycle_id") % 2).agg(F.max("load_seconds"))
    assert sorted(r[1] > 1 for r in longest.collect()) == [False, True]


def test_waiting_files_are_one_batch(spark, sf001, tmp_path):
    """Every batch reads the static tables anew, so the number of files must not set the number of batches."""
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(sf001):
        if name != "haul_cycles.parquet":
            os.symlink(os.path.join(sf001, name), tables / name)
    spark.read.parquet(f"{sf001}/haul_cycles.parquet").repartition(3).write.parquet(str(tables / "haul_cycles.parquet"))
    S.encode_scale_stream(spark, str(tables), str(tmp_path / "rows"), str(tmp_path / "checkpoint"))
    assert [name for name in os.listdir(tmp_path / "checkpoint" / "commits") if name.isdigit()] == ["0"]
    assert spark.read.parquet(str(tmp_path / "rows")).count() == FT.training_rows(MineTables(spark, sf001)).count()


def test_stream_remembers_only_scored_cycles(spark, sf001, tmp_path):
    """What a stream keeps of each cycle grows for ever, so cycles without a score must leave nothing behind."""
    model = save_linear_model(MineTables(spark, sf001))
    S.score_stream(spark, sf001, model, str(tmp_path / "scores"), str(tmp_path / "checkpoint"))
    kept = spark.read.format("statestore").load(str(tmp_path / "checkpoint")).count()
    loads = cycle_pass_facts_frame(MineTables(spark, sf001), ["tonelajevims"]).filter(
        "tonelajevims > 1500 and not isnan(tonelajevims) and passes >= 4 and pass_tonnes between 180 and 400").count()
    assert kept == loads
