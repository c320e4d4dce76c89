"""Column statistics: null profile, modes, quantiles, ranges, spreads, correlations.

Each statistic is one aggregation over the table (partial aggregates
combine map-side); only the small result (one row per column or pair)
leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_missing(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (DoubleType, FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Null count (NaN counts as null in floating columns) and percentage per column."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(_is_missing(df, c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    stacked = counts.select(
        "_n", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(f"_c{i}").alias("null_count"))
                                  for i, c in enumerate(cols)])).alias("_s"))
    return stacked.select(
        "_s.column_name", F.col("_s.null_count").cast("bigint").alias("null_count"),
        (F.lit(100.0) * F.col("_s.null_count") / F.col("_n")).alias("null_pct"))


def sparse_columns(df: DataFrame, max_null_pct: float = 80.0) -> DataFrame:
    """Columns with strictly more than ``max_null_pct`` percent nulls."""
    return null_profile(df).filter(F.col("null_pct") > max_null_pct).select("column_name", "null_pct")


def column_mode(df: DataFrame, c: str) -> DataFrame:
    """Most frequent non-null value of ``c``; the smallest value wins a tie.

    Counted with ``groupBy(value)`` so memory is bounded by the distinct
    values per task rather than by one aggregation buffer.  One-row result.
    """
    counts = df.filter(F.col(c).isNotNull()).groupBy(c).count()
    return counts.agg(F.min_by(F.col(c), F.struct(-F.col("count"), F.col(c))).alias(c))


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict:
    """The modes as Python scalars, one small job per column."""
    return {c: column_mode(df, c).first()[c] for c in cols}


#: Rows whose distinct values may be ranked in one task.
MAX_RANKED_ROWS = 1_600_000


class Span(NamedTuple):
    """Where an order statistic lies: between two values, both excluded, None being open."""

    column: str
    rank: int  # among the span's rows, from 0
    rows: int
    low: float | None = None
    high: float | None = None

    def value(self) -> Column:
        """The column's value where it lies in the span, else null."""
        v = F.col(self.column)
        inside = v.isNotNull()
        if self.low is not None:
            inside &= v > self.low
        if self.high is not None:
            inside &= v < self.high
        return F.when(inside, v)


def _narrowed(values: DataFrame, spans: dict, accuracy: int) -> tuple[dict, dict]:
    """Each span cut at two values around its rank: (found values, smaller spans)."""
    shares = []
    for s in spans.values():
        margin = 2.0 * s.rows / accuracy + 1
        shares.append([min(1.0, max(0.0, (s.rank + side) / s.rows)) for side in (-margin, margin)])
    cuts = values.agg(*[F.percentile_approx(s.value(), p, accuracy).alias(f"c{i}")
                        for i, (s, p) in enumerate(zip(spans.values(), shares))]).first()
    counts = []
    for i, s in enumerate(spans.values()):
        v, (a, b) = s.value(), cuts[i]
        counts += [F.count_if(c).alias(f"n{i}_{j}") for j, c in enumerate((v < a, v == a, (v > a) & (v < b), v == b))]
    sizes = values.agg(*counts).first()
    found, smaller = {}, {}
    for i, (name, s) in enumerate(spans.items()):
        a, b = cuts[i]
        below, at_a, between, at_b = sizes[4 * i:4 * i + 4]
        if a == b:
            at_b = 0  # the same rows as at ``a``
        rank = s.rank
        for rows, outcome in ((below, (s.low, a)), (at_a, a), (between, (a, b)), (at_b, b),
                              (s.rows - below - at_a - between - at_b, (b, s.high))):
            if rank < rows:
                if isinstance(outcome, tuple):
                    smaller[name] = Span(s.column, rank, rows, *outcome)
                else:
                    found[name] = outcome
                break
            rank -= rows
    return found, smaller


def order_statistics(values: DataFrame, spans: dict, accuracy: int = 10_000, max_ranked: int = MAX_RANKED_ROWS) -> dict:
    """Exact order statistics of columns without sorting the table.

    ``spans`` names each one wanted by its column and rank.  While a span holds
    more than ``max_ranked`` rows, a quantile sketch cuts it at two values
    around the rank, and one count per part tells which part holds it.  Cut
    values leave the span, so it always shrinks, also when one value fills most
    of the table.  The distinct values of the small spans are then ranked, one
    task for each.
    """
    found: dict = {}
    while wide := {name: s for name, s in spans.items() if s.rows > max_ranked}:
        hit, smaller = _narrowed(values, wide, accuracy)
        found |= hit
        spans = {name: s for name, s in spans.items() if name not in wide} | smaller
    if not spans:
        return found
    names = list(spans)
    candidates = F.array(*[F.struct(F.lit(i).alias("target"), F.lit(s.rank).cast("long").alias("want"),
                                    s.value().alias("value")) for i, s in enumerate(spans.values())])
    counted = (values.select(F.explode(candidates).alias("s")).select("s.*").filter("value is not null")
               .groupBy("target", "want", "value").count())
    w = Window.partitionBy("target").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = (counted.withColumn("upto", F.sum("count").over(w))
            .filter("upto - count <= want and want < upto").select("target", "value").collect())
    return found | {names[h["target"]]: h["value"] for h in hits}


def exact_quantiles(values: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10_000,
                    max_ranked: int = MAX_RANKED_ROWS) -> dict[str, tuple[int, dict]]:
    """Count and quantiles of each column, interpolated linearly at position ``p (n - 1)``.

    Nulls take no part.  All columns share every pass over ``values``.
    """
    counts = values.agg(*[F.count(c).alias(c) for c in columns]).first()
    spans = {(c, k): Span(c, k, counts[c]) for c in columns if counts[c] for p in probs
             for k in {math.floor(p * (counts[c] - 1)), math.ceil(p * (counts[c] - 1))}}
    stats = order_statistics(values, spans, accuracy, max_ranked)

    def quantile(c: str, p: float) -> float | None:
        if not counts[c]:
            return None
        at = p * (counts[c] - 1)
        low, high = stats[c, math.floor(at)], stats[c, math.ceil(at)]
        return low + (high - low) * (at - math.floor(at)) if high != low else low

    return {c: (counts[c], {p: quantile(c, p) for p in probs}) for c in columns}


def _measured(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """The measures as doubles; NaN is no measurement and becomes null."""
    return df.select(*[F.nanvl(x.cast("double"), F.lit(None).cast("double")).alias(name) for name, x in measures.items()])


def exact_quartiles(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Exact Q1, Q3 (linear interpolation between order statistics), IQR and n per measure."""
    rows = []
    for name, (n, q) in exact_quantiles(_measured(df, measures), list(measures), (0.25, 0.75)).items():
        q1, q3 = q[0.25], q[0.75]
        rows.append((name, n, q1, q3, None if q1 is None else q3 - q1))
    return df.sparkSession.createDataFrame(rows, "measure string, n bigint, q1 double, q3 double, iqr double")


def approx_quartiles(df: DataFrame, measures: dict[str, Column], accuracy: int = 10_000) -> DataFrame:
    """Q1 and Q3 from a mergeable quantile sketch (rank error about n / accuracy).

    Each task builds a sketch of bounded size and the sketches merge, so this
    scales to any table size; the returned quartiles are values present in
    the data.  ``n`` is exact.  One pass serves all measures.
    """
    one = _measured(df, measures).agg(*[
        F.struct(F.lit(name).alias("measure"), F.count(name).alias("n"),
                 F.percentile_approx(name, [0.25, 0.75], accuracy).alias("q")).alias(name) for name in measures])
    return one.select(F.explode(F.array(*measures)).alias("s")).select(
        "s.measure", "s.n", F.col("s.q")[0].alias("q1"), F.col("s.q")[1].alias("q3"),
        (F.col("s.q")[1] - F.col("s.q")[0]).alias("iqr"))


def iqr_fences(q1: float | None, q3: float | None, k: float = 1.5) -> tuple[float | None, float | None]:
    """Rounded (half to even) fences ``Q1 - k IQR`` and ``Q3 + k IQR``."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return float(round(q1 - k * iqr)), float(round(q3 + k * iqr))


def clip(x: Column, lower: float | None, upper: float | None) -> Column:
    """``min(max(x, lower), upper)`` with null kept null."""
    if lower is None or upper is None:
        return x
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lower)), F.lit(upper)))


def column_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, min and max per column (one aggregation, unpivoted)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("n"),
                 F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
        for i, c in enumerate(cols)])).alias("_s")).select("_s.*")


def stddev_ranking(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample standard deviation per column, ranked largest first (ties by name, nulls last)."""
    one = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)])
    long = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_s{i}").alias("stddev"))
        for i, c in enumerate(cols)])).alias("_s")).select("_s.*")
    # The ranking window runs over one row per column: a handful of rows.
    w = Window.orderBy(F.col("stddev").desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def pairwise_moments(df: DataFrame, cols: Sequence[str]):
    """Pairwise-complete moments of every pair of columns, as NumPy matrices.

    Values are shifted by their column means (one small aggregation) for
    numerical stability.  Each Arrow batch is reduced to a handful of k x k
    matrix products (counts, sums, sums of squares and cross products over
    the rows where both columns are present); Spark sums the per-batch
    matrices, so only k x k numbers per batch are shuffled.
    """
    import numpy as np
    import pandas as pd

    k = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = [float(means[f"m{i}"]) if means[f"m{i}"] is not None else 0.0 for i in range(k)]
    names = [f"_v{i}" for i in range(k)]
    narrow = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)])

    def moments(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            v = pdf[names].to_numpy(dtype=np.float64)
            mask = ~np.isnan(v)
            d = np.where(mask, v - np.array(shift), 0.0)
            m = mask.astype(np.float64)
            parts = np.stack([m.T @ m, d.T @ m, (d * d).T @ m, d.T @ d])
            yield pd.DataFrame({"i": np.arange(parts.size), "v": parts.ravel()})

    summed = narrow.mapInPandas(moments, "i long, v double").groupBy("i").agg(F.sum("v").alias("v"))
    flat = np.zeros(4 * k * k)
    for r in summed.collect():
        flat[r["i"]] = r["v"]
    n, sx, sxx, sxy = flat.reshape(4, k, k)
    return n, sx, sxx, sxy


def correlation_rows(cols: Sequence[str], n, sx, sxx, sxy) -> list[tuple]:
    """(x, y, n, corr) for every ordered pair from pairwise moments; null when undefined."""
    out = []
    k = len(cols)
    for i in range(k):
        for j in range(k):
            cnt = n[i, j]
            corr = None
            if cnt >= 2:
                # Pairwise-complete sums: sx[i, j] is the sum of x_i over rows where x_j is present.
                cov = sxy[i, j] - sx[i, j] * sx[j, i] / cnt
                vx = sxx[i, j] - sx[i, j] ** 2 / cnt
                vy = sxx[j, i] - sx[j, i] ** 2 / cnt
                tol = 1e-12
                if vx > tol * max(sxx[i, j], 1e-300) and vy > tol * max(sxx[j, i], 1e-300):
                    corr = float(max(-1.0, min(1.0, cov / math.sqrt(vx * vy))))
            out.append((cols[i], cols[j], int(cnt), corr))
    return out


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair over pairwise-complete rows.

    A pair with fewer than two complete rows, or with a constant column on
    those rows, gets a null correlation.
    """
    moments = pairwise_moments(df, cols)
    return df.sparkSession.createDataFrame(correlation_rows(cols, *moments),
                                           "x string, y string, n bigint, corr double")
