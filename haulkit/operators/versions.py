"""Soft deletes, exact repeats and versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def live_rows(df: DataFrame, deleted_col: str = "tiem_elimin") -> DataFrame:
    """Rows whose soft-delete time is null."""
    return df.filter(F.col(deleted_col).isNull())


def one_per_row_key(df: DataFrame, row_key: str = "id") -> DataFrame:
    """Collapse exact repeats of a row, identified by its row key.

    The cycle table promises that rows equal in their row key are copies, so
    deduplicating on the key alone equals a full-row ``distinct`` while
    hashing one column.  Partial aggregation removes most copies before the
    shuffle.
    """
    return df.dropDuplicates([row_key])


def latest_version(df: DataFrame, key: str, version: str, columns: Sequence[str],
                   deleted_col: str | None = "tiem_elimin") -> DataFrame:
    """The highest ``version`` row per ``key``, kept only if that row is live.

    A deleted newest version hides the event entirely; there is no fallback
    to an older live version.  Written as ``max(struct(version, ...))`` so
    Spark combines map-side before the shuffle instead of ranking rows.
    """
    carried = [c for c in columns if c not in (key, version)]
    if deleted_col is not None and deleted_col not in carried:
        carried.append(deleted_col)
    picked = (df.groupBy(key)
              .agg(F.max(F.struct(F.col(version).alias("_v"), *[F.col(c) for c in carried]))
                   .alias("_latest")))
    out = picked.select(F.col(key), F.col("_latest._v").alias(version),
                        *[F.col(f"_latest.{c}").alias(c) for c in carried])
    if deleted_col is not None:
        out = out.filter(F.col(deleted_col).isNull()).drop(deleted_col)
    return out


def top_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (a total order), all columns kept."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    picked = df.groupBy(*keys).agg(
        F.max(F.struct(*order_fields, *[F.col(c) for c in others])).alias("_top"))
    return picked.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in others])
