"""Feature preparation: indicator encoding, min-max scaling, screening, splits.

Fitted state (category lists, scaling bounds) is small and explicit so it
can be stored and re-applied to new rows or to a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkit.operators.ordered import global_positions
from haulkit.operators.profiling import column_ranges


def fit_categories(df: DataFrame, col: str) -> StringIndexerModel:
    """Learn the distinct non-null values of ``col`` in alphabetical order.

    The fitted model can be saved and loaded; applied to new rows it rejects
    a value it has not seen (``handleInvalid='error'``).
    """
    indexer = StringIndexer(inputCol=col, outputCol=f"{col}_index",
                            stringOrderType="alphabetAsc", handleInvalid="error")
    return indexer.fit(df.filter(F.col(col).isNotNull()))


def indicator_rows(df: DataFrame, key: str, col: str, categories: Sequence[str]) -> DataFrame:
    """Long form: one row per (row, category) with a 0/1 indicator; null matches nothing."""
    cats = F.array(*[F.lit(c) for c in categories])
    return df.select(key, col, F.explode(cats).alias("category")).select(
        key, "category",
        F.coalesce((F.col(col) == F.col("category")).cast("int"), F.lit(0)).alias("indicator"))


def indicator_columns(col: str | Column, categories: Sequence[str], prefix: str) -> dict[str, Column]:
    """Wide form: ``<prefix><category>`` is 1 on an exact match, else 0 (unseen or null -> all 0)."""
    c = F.col(col) if isinstance(col, str) else col
    return {f"{prefix}{v}": F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)) for v in categories}


def fit_min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Stored bounds: min and max of each column's non-null values."""
    rows = column_ranges(df, cols).collect()
    return {r.column_name: (r.min_value, r.max_value) for r in rows}


def scale_min_max(col: str, bounds: tuple[float | None, float | None]) -> Column:
    """``(x - min) / (max - min)`` without clipping; a constant column gives 0, null stays null."""
    lo, hi = bounds
    x = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.when(x.isNull(), x).otherwise(F.lit(0.0))
    if hi == lo:
        return F.when(x.isNull(), x).otherwise(F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def hash_fraction(key: str | Column, seed: int, buckets: int = 10_000) -> Column:
    """Repeatable bucket in ``[0, buckets)`` from ``md5('<seed>:<key>')``.

    It depends only on the seed and the key, never on partitioning or row
    order, and is computed identically by other SQL engines.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def split_random(df: DataFrame, key: str, weights: Sequence[tuple[str, float]], seed: int = 42,
                 out: str = "split") -> DataFrame:
    """Assign each row to a named split by hash bucket (approximate sizes, exact repeatability)."""
    b = hash_fraction(key, seed)
    expr = None
    edge = 0.0
    for i, (name, w) in enumerate(weights):
        edge += w
        cond = b < F.lit(int(round(edge * 10_000)))
        if i == len(weights) - 1:
            expr = F.lit(name) if expr is None else expr.otherwise(F.lit(name))
        else:
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, expr)


def split_ordered(df: DataFrame, order: Sequence[Column],
                  shares: Sequence[tuple[str, int]] = (("train", 75), ("validation", 15), ("test", 10)),
                  out: str = "split") -> DataFrame:
    """Unshuffled split by position in a global order (percent shares, floors of ``share * n``)."""
    pos = global_positions(df, order, "position", "_n")
    expr = None
    cum = 0
    for i, (name, pct) in enumerate(shares):
        cum += pct
        if i == len(shares) - 1:
            expr = expr.otherwise(F.lit(name))
        else:
            cond = F.col("position") < F.floor(F.col("_n") * F.lit(cum) / F.lit(100))
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return pos.withColumn(out, expr).drop("_n")
