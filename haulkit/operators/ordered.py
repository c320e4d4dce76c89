"""Operators over one global row order without a single-partition window.

An unpartitioned window sends every row to one task.  These operators cut
the order into ranges, work inside each range in parallel, reduce it to a
one-row summary, scan the small summary table, and join the carried-in values
back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkit.session import stored

_BUCKET = "_bucket"


def fill_forward(df: DataFrame, order: Sequence[str], bucket: Column,
                 columns: Sequence[str], step_seconds: float = 0.0) -> DataFrame:
    """Replace nulls with the last earlier non-null value of the same column.

    ``order`` is a total order over rows; ``bucket`` must be non-decreasing in
    that order (for example ``floor(id / 65536)`` when ordering by ``id``).
    A filled value gets ``step_seconds`` added once: consecutive nulls all
    receive the same value.  Nulls before the first value stay null.
    """
    b = df.withColumn(_BUCKET, bucket)
    w = (Window.partitionBy(_BUCKET).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = b.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"_in_{c}") for c in columns])

    # Last non-null value per column and bucket, then carried across buckets.
    order_key = F.struct(*[F.col(o) for o in order])
    summary = b.groupBy(_BUCKET).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"_s_{c}")
        for c in columns])
    scan = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(_BUCKET, *[
        F.last(f"_s_{c}", ignorenulls=True).over(scan).alias(f"_c_{c}") for c in columns])

    joined = within.join(carry, _BUCKET, "left")
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds))
    filled = {}
    for c in columns:
        prior = F.coalesce(F.col(f"_in_{c}"), F.col(f"_c_{c}"))
        filled[c] = F.when(F.col(c).isNotNull(), F.col(c)).otherwise(prior + step) \
            if step_seconds else F.coalesce(F.col(c), prior)
    return (joined.withColumns(filled)
            .drop(_BUCKET, *[f"_in_{c}" for c in columns], *[f"_c_{c}" for c in columns]))


def in_ranges(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` written in ``order`` and cut into ranges that hold about equally many rows.

    Adds ``_range``, which numbers the ranges in order, and ``_at``, the row's
    place in its range from 0.  Spark samples the rows to place the cuts, so a
    range stays small even if all rows fall on one day or belong to one group.
    """
    row = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row within it
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", row)
    return stored(placed, "ordered").select(
        *df.columns, F.shiftright("_row", 33).alias("_range"), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)).alias("_at"))


def global_positions(df: DataFrame, order: Sequence[str | Column], position_col: str = "position",
                     total_col: str | None = "_n") -> DataFrame:
    """Zero-based position of each row in a total ``order``, plus the row count."""
    placed = in_ranges(df, order)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy()).alias("_total"))
    # One row per range, and there are no more ranges than shuffle partitions.
    out = placed.join(F.broadcast(offsets), "_range").withColumn(position_col, F.col("_offset") + F.col("_at"))
    if total_col:
        out = out.withColumn(total_col, F.col("_total"))
    return out.drop("_range", "_at", "_offset", "_total")


def previous_in_group(df: DataFrame, group: str, order: Sequence[str], value: str, out_col: str) -> DataFrame:
    """``value`` of the preceding row of the same group in ``order`` (null for the first).

    Equals ``lag(value) over (partition by group order by order)``, but a hot
    group is spread over several ranges; each range's first row takes the last
    value of the group's range before it.  Rows with a null group get null.
    """
    placed = in_ranges(df, [group, *order])
    held = F.struct(F.col(value).alias("v"))  # tells a null value from a missing row
    before = F.lag(held).over(Window.partitionBy(group, "_range").orderBy("_at"))
    last = placed.filter(F.col(group).isNotNull()).groupBy(group, "_range").agg(F.max_by(held, "_at").alias("_last"))
    carry = last.select(group, "_range", F.lag("_last").over(Window.partitionBy(group).orderBy("_range")).alias("_carry"))
    out = placed.withColumn("_lag", before).join(carry, [group, "_range"], "left")
    return (out.withColumn(out_col, F.when(F.col(group).isNotNull(), F.coalesce("_lag", "_carry")["v"]))
            .drop("_range", "_at", "_lag", "_carry"))
