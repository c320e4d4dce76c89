"""Sorting, previews and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_time(df: DataFrame, time_col: str, key: str) -> DataFrame:
    """Ascending by time with nulls last; the key breaks ties so the order is total."""
    return df.orderBy(F.col(time_col).asc_nulls_last(), F.col(key).asc())


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated order (Spark plans a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, score: str, k: int, key: str) -> DataFrame:
    """The ``k`` highest-scoring rows, ties broken by the key."""
    return df.orderBy(F.col(score).desc_nulls_last(), F.col(key).asc()).limit(k)
