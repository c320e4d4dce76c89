"""Nearest neighbours by inner product with collision-counting hashing.

Vectors are projected on random lines, each kept as a sorted array.  Around the
query's own projection a window grows on every line, which hashes the vectors
anew at each radius without rebuilding anything.  A vector collides with the
query on a line when it lies in the window; vectors that collide on enough lines
are compared exactly.  Windows grow until enough vectors are.

Lengths are evened out by one extra coordinate, so that the nearest vector has
the largest inner product.  Rows are dealt into blocks of bounded size that meet
blocks of queries, and each meeting keeps its best, so all rows are searched.

Defined results: vectors that are null, zero or hold null or non-finite numbers
take no part, nor do rows without ``vec_id``; repeated rows count once; a query
meets only vectors of its own dimension; rows with the query's ``vec_id`` are not its neighbours;
an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulkit.llm.storage import keep, read_table

NEIGHBOURS = 20
LINES = 64
#: Share of the lines on which a candidate must collide.
COLLISIONS = 0.7
#: A block's windows grow until this share of it, and ten times the neighbours asked for, are candidates.
CANDIDATES = 0.15
FIRST_RADIUS, GROWTH = 0.6, 1.2
#: A block has fewer than 65,536 rows, however unevenly rows are dealt.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024


def search_block(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, neighbour, score) of the up to ``k`` best found for each query."""
    lengths = np.linalg.norm(rows, axis=1)
    longest = lengths.max()
    even = np.concatenate([rows / longest, np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))[:, None]], 1)
    lines = np.random.default_rng(7).standard_normal((even.shape[1], LINES))
    places = even @ lines
    order = np.argsort(places, axis=0).T
    places = np.take_along_axis(places.T, order, 1)
    # Where each row stands in each sorted array; a window there is a range of these numbers.
    standing = np.empty(order.shape, np.uint16)
    np.put_along_axis(standing, order, np.arange(len(rows), dtype=np.uint16)[None], 1)
    centres = (queries / np.linalg.norm(queries, axis=1)[:, None]) @ lines[:-1]
    wanted = min(len(rows), int(10 * k + CANDIDATES * len(rows)))
    least = int(COLLISIONS * LINES)

    @cache
    def windows(step: int) -> tuple[np.ndarray, np.ndarray]:
        """First place and size of every query's window on each line after ``step`` widenings."""
        low, high = (np.stack([np.searchsorted(p, c + side) for p, c in zip(places, centres.T, strict=True)], 1)
                     for side in (-FIRST_RADIUS * GROWTH ** step, FIRST_RADIUS * GROWTH ** step))
        return low.astype(np.uint16)[:, :, None], (high - low).astype(np.uint16)[:, :, None]

    def candidates(query: int, step: int) -> np.ndarray:
        begin, size = (x[query] for x in windows(step))
        inside = standing - begin < size  # numbers before the window wrap around
        return np.flatnonzero(np.add.reduce(inside.view(np.uint8), 0, dtype=np.uint8) >= least)

    step, found = 0, []
    for at in range(len(queries)):  # most queries need as wide a window as the one before
        near = candidates(at, step)
        while len(near) < wanted:
            step += 1
            near = candidates(at, step)
        while step and len(narrower := candidates(at, step - 1)) >= wanted:
            step, near = step - 1, narrower
        near = near[ids[near] != query_ids[at]]
        scores = (rows[near] * queries[at]).sum(1)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), query_ids[at]), ids[near[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest(vectors: DataFrame, query: str, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of each row that fulfils ``query``."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = keep(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                  .filter(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)).distinct(),
                  "vectors")
    asked = usable.filter(query)
    blocks = usable.count() // BLOCK_ROWS + 1
    query_blocks = asked.count() // BLOCK_QUERIES + 1

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        mine, other = (query_blocks, blocks) if asks else (blocks, query_blocks)
        own = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(mine)).cast("long")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long")))
        rows = rows.select("*", own.alias("own")).select("*", every.alias("every"))
        i, j = ("own", "every") if asks else ("every", "own")
        return rows.select(F.col(i).alias("i"), F.col(j).alias("j"), F.size("embedding").alias("dimension"),
                           F.lit(asks).alias("asks"), "vec_id", "embedding")

    def search(table: pa.Table) -> pa.Table:
        asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
        values = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        else:
            found = search_block(values[~asks], ids[~asks], values[asks], ids[asks], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    best = (dealt(asked, True).unionByName(dealt(usable, False)).groupBy("i", "j", "dimension")
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
