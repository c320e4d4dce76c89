"""Keeping a written table current by merging batches into it.

The table holds the newest version of every key, deleted ones included, in
folders that each cover a range of keys.  A batch rewrites only the folders
whose keys it touches.  Versions decide what is newer, so a batch that is
merged twice, or late, changes nothing that it should not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

#: Keys that share a folder; one task writes it.
KEYS_PER_FOLDER = 1 << 20


def create_versioned_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """An empty table below ``path``."""
    spark.createDataFrame([], schema).write.parquet(path)


def read_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest version of every key, and ``key_range``, its folder."""
    return spark.read.schema(StructType([*schema.fields]).add("key_range", LongType())).parquet(path)


def merge_batch(path: str, batch: DataFrame, key: str, version: str) -> None:
    """Merge ``batch``, which has the table's columns, into the table below ``path``."""
    folder = F.floor(F.col(key) / KEYS_PER_FOLDER).cast("long")
    new = batch.withColumn("key_range", folder)
    touched = new.select("key_range").distinct()
    held = read_versions(batch.sparkSession, path, batch.schema).join(touched, "key_range", "left_semi")
    newest = held.unionByName(new).groupBy("key_range", key).agg(
        F.max_by(F.struct(*[c for c in batch.columns if c != key]), version).alias("row"))
    (newest.select("key_range", key, "row.*").repartition("key_range")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("key_range").parquet(path))
