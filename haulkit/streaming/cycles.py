"""Structured Streaming over the cycle table.

New cycle rows are read as a file stream; the loading records, pass
sensors and dimensions are static tables joined to each micro-batch.  The
fitted state (loader categories, scaling bounds, the saved model) is
computed once from the batch tables and applied unchanged to every row, so
a streamed row encodes and scores exactly as it would in batch.

Exactly once: repeated source rows are removed by streaming deduplication
on the row key (state kept in the state store, RocksDB by default here so
state lives on disk rather than in executor memory), and progress lives in
the query's checkpoint folder, so a restarted query resumes where it
stopped without losing or repeating rows; the file sink commits each batch
atomically.

A micro-batch takes all files that have arrived, because every batch reads the static
tables anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.operators import features as FE
from haulkit.operators.profiling import column_ranges
from haulkit.plans import core
from haulkit.plans.features import FEATURES, LOADER_CATEGORIES, with_loader_indicators
from haulkit.plans.modelling import save_linear_model, score_with_saved
from haulkit.session import new_work_dir
from haulkit.sources import schemas
from haulkit.sources.tables import MineTables, table_path

#: Used unless the session says otherwise.  Counting the kept keys would look up each one once more.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def cycle_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The cycle table as a file stream with its declared schema; a batch takes all new files unless told otherwise."""
    for name, value in STATE_SETTINGS.items():
        if spark.conf.get(name, None) in (None, ""):
            spark.conf.set(name, value)
    path = table_path(tables_dir, "haul_cycles")
    reader = spark.readStream.schema(schemas.SCHEMAS["haul_cycles"])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for that file name only.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _file(spark: SparkSession, path: str):
    """The path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file(spark, path)
    return fs.exists(p)


def _is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _file(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _streamed_tables(spark: SparkSession, tables_dir: str) -> MineTables:
    batch = MineTables(spark, tables_dir)
    return batch.replace(haul_cycles=cycle_stream(spark, tables_dir))


def run_to_completion(df: DataFrame, output: str, checkpoint: str) -> None:
    """Process everything available, then stop; rerunning resumes from the checkpoint."""
    q = (df.writeStream.format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def encode_scale_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str) -> None:
    """Stream cycles into indicator-encoded, min-max scaled modelling rows.

    The first start writes the scaling bounds beside the checkpoint; later
    ones reuse them, so all output is on one scale.
    """
    fitted = f"{checkpoint}-bounds"
    if not _exists(spark, f"{fitted}/_SUCCESS"):
        column_ranges(core.pass_training_rows_frame(MineTables(spark, tables_dir)), FEATURES) \
            .write.mode("append").parquet(fitted)
    bounds = {r.column_name: (r.min_value, r.max_value) for r in spark.read.parquet(fitted).collect()}
    rows = core.pass_training_rows_frame(_streamed_tables(spark, tables_dir))
    encoded = rows.select(
        "cycle_id",
        *[c.alias(n) for n, c in FE.indicator_columns("loader_name", LOADER_CATEGORIES, "loader_").items()],
        *[FE.scale_min_max(c, bounds[c]).alias(c) for c in FEATURES])
    run_to_completion(encoded, output, checkpoint)


def stream_encode_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-encode")
    encode_scale_stream(spark, tables_dir, f"{work}/rows", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/rows")


def score_stream(spark: SparkSession, tables_dir: str, model_path: str, output: str,
                 checkpoint: str) -> None:
    """Stream cycles through the saved pass model; one rounded prediction per modelling row."""
    rows = with_loader_indicators(core.pass_training_rows_frame(_streamed_tables(spark, tables_dir)))
    scored = score_with_saved(rows, model_path)
    run_to_completion(scored.select("cycle_id", F.col("prediction").cast("double"),
                                    F.rint("prediction").try_cast("bigint").alias("rounded")),
                      output, checkpoint)


def stream_score_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    model_path = save_linear_model(MineTables(spark, tables_dir))
    work = new_work_dir(spark, "stream-score")
    score_stream(spark, tables_dir, model_path, f"{work}/scores", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/scores")
