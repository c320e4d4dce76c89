"""The raw fleet-management tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder.
``MineTables`` opens them lazily, so a job only scans the tables (and,
through Catalyst's column pruning, the columns) it actually uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulkit.session import stored

FACT_TABLES = ("haul_cycles", "shovel_loads", "pass_sensors", "equipment_states")
DIMENSION_TABLES = (
    "equipment", "state_catalog", "shifts", "road_nodes", "dump_sites",
    "load_sites", "dig_blocks", "tonnage_factors",
)
SOURCE_TABLES = FACT_TABLES + DIMENSION_TABLES

# The eleven phase timestamps of a haul cycle, in the order the phases occur:
# arrive, wait, spot, spotted, load start, haul start (= load end), dump
# queue, reverse, ready to dump, dump, travel back (cycle end).
PHASE_COLUMNS = (
    "tiem_llegada", "tiem_esperando", "tiem_cuadra", "tiem_cuadrado",
    "tiem_carga", "tiem_acarreo", "tiem_cola", "tiem_retro", "tiem_listo",
    "tiem_descarga", "tiem_viajando",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class MineTables:
    """Lazy access to the raw tables below ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.tables_dir, name))
        return self._cache[name]

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A small table that ``build`` makes of others, written once so that Spark plans with its real size."""
        if name not in self._cache:
            self._cache[name] = stored(build(), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.table(name)
        raise AttributeError(name)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "MineTables":
        """Tables given as DataFrames, e.g. a stream of cycles with static dimensions."""
        t = cls(spark, "")
        t._cache.update(frames)
        return t

    def replace(self, **frames: DataFrame) -> "MineTables":
        t = MineTables(self.spark, self.tables_dir)
        t._cache.update(self._cache)
        t._cache.update(frames)
        return t
