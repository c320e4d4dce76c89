"""Near-duplicate documents by weighted MinHash over runs of words.

A document is the multiset of its runs of five words.  Two documents are near
duplicates if the sum of the smaller counts is at least 0.8 of the sum of the
larger ones.  BagMinHash signs the multisets: each run has Poisson processes
over ranges of counts that double in size, a document sees the points below its
own count, and each component of its signature keeps the earliest point.  Two
signatures agree in a component as often as the multisets overlap.

Signatures are cut into bands.  Documents that share a band are compared with
the most connected document of that band first, which settles groups of copies
with one comparison each.  Only documents that are still apart are then compared
with each other.  Every link is verified on the whole texts, and connected
documents form a class.

Defined results: null and empty texts are in a class of their own row; a text of
fewer than five words is one run; equal texts share a class; rows with a null
``doc_id`` take part, and the class is named by the smallest id that is not null;
an empty table gives no rows; further columns are ignored.  Texts are told apart
by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.bitmap import possible
from haulkit.llm.components import connected_components
from haulkit.llm.shingles import mix, window_hashes
from haulkit.llm.storage import keep, read_table

RUN = 5
LEAST_OVERLAP = 0.8
#: A pair at the least overlap shares no band in about one of 1,500 cases, a closer one far more rarely.
BANDS, ROWS = 24, 6
#: Documents compared with as many others at a time, once a band's centre does not settle it.
BLOCK = 300

_POINT, _PLACE, _LEVEL = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


def bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, run, count) of the distinct runs of each text, ordered by text and run."""
    runs, owner, _ = window_hashes([words_of(t) for t in texts], RUN, whole_short=True)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    return owner[at], runs[at], np.diff(np.append(at, len(runs)))


def signatures(owner: np.ndarray, run: np.ndarray, count: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Earliest points of each of ``texts`` multisets in ``size`` components.

    Counts fall into the ranges [0, 1), [1, 2), [2, 4), [4, 8) and so on.  A
    range's process has a rate as large as the range, and each of its points a
    component and a height in the range; a multiset sees it if its count is higher.
    """
    best = np.full((texts, size), np.inf)
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    entry = np.repeat(np.arange(len(run)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level == 0, 1.0, 2.0 ** (level - 1))
    low = np.where(level == 0, 0.0, width)
    seed = mix(run[entry] + level.astype(np.uint64) * _LEVEL)
    owner, count, time = owner[entry], count[entry], np.zeros(len(entry))
    done, points = 0, 1
    while len(seed):
        steps = np.arange(done + 1, done + points + 1).astype(np.uint64)
        drawn = mix(seed[:, None] + steps * _POINT)
        gaps = -np.log(((drawn >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / (size * width)[:, None]
        times = time[:, None] + np.cumsum(gaps, 1)
        place = mix(drawn ^ _PLACE)
        seen = low[:, None] + width[:, None] * ((place >> np.uint64(32)).astype(float) * 2.0 ** -32) < count[:, None]
        component = (place & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        np.minimum.at(best, (np.broadcast_to(owner[:, None], seen.shape)[seen], component[seen].astype(np.int64)),
                      times[seen])
        time = times[:, -1]
        open_ = time < best.max(1)[owner]  # later points cannot be the earliest any more
        seed, owner, count, time, width, low = (x[open_] for x in (seed, owner, count, time, width, low))
        done, points = done + points, min(2 * points, 64)
    return best


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and bands of each document with words."""
    size = BANDS * ROWS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                best = signatures(*bags(part["text"].to_pylist()), part.num_rows, size)
                parts = mix(best.view(np.uint64))
                bands = np.zeros((len(parts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * _POINT + parts[:, row::ROWS])
                kept = pa.array(np.isfinite(best[:, 0]))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["text_key"],
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "bands"]).filter(kept)

    texts = docs.filter("text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(run, "doc_id long, text_key long, bands array<long>")


def occurrences(texts: list[str]) -> list[np.ndarray]:
    """Each text's runs as a set of 32-bit numbers, one for every occurrence of a run.

    The k-th occurrence of a run has the same number in all texts, so two
    multisets overlap as these sets do.
    """
    owner, run, count = bags(texts)
    which = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    number = (mix(np.repeat(run, count) + which.astype(np.uint64) * _LEVEL) >> np.uint64(32)).astype(np.uint32)
    ends = np.searchsorted(np.repeat(owner, count), np.arange(1, len(texts)))
    return [np.unique(part) for part in np.split(number, ends)]


def overlaps(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Size of the common part over that of the union, for each pair of sets."""
    sizes = np.array([[len(x) for x in ones], [len(x) for x in others]]).reshape(2, -1)
    pair = np.concatenate([np.repeat(np.arange(len(ones), dtype=np.uint64), n) for n in sizes])
    keys = np.sort((pair << np.uint64(32)) | np.concatenate([*ones, *others, np.zeros(0, np.uint32)]))
    common = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).astype(np.int64), minlength=len(ones))
    return common / np.maximum(1, sizes.sum(0) - common)


def _with_occurrences(texts: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                sets = pa.array([x.tobytes() for x in occurrences(part["text"].to_pylist())], pa.binary())
                yield pa.RecordBatch.from_arrays([part["text_key"], sets], names=["text_key", "runs"])

    return texts.select("text_key", "text").mapInArrow(run, "text_key long, runs binary")


def _sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint32) for x in column]


def verified(pairs: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """``pairs`` (a, b) of text keys whose whole texts overlap by ``least`` or more."""
    both = pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                near = overlaps(_sets(part["runs_a"]), _sets(part["runs_b"])) >= least
                yield part.select(["a", "b"]).filter(pa.array(near))

    return both.mapInArrow(run, "a long, b long")


def near_duplicate_classes(docs: DataFrame, least: float = LEAST_OVERLAP) -> DataFrame:
    """(doc_id, text_key, class_id, component) of every document; ``text_key`` is ``xxhash64(text)``.

    ``class_id`` is the smallest ``doc_id`` of the class.  ``component`` tells classes
    apart even if ids repeat or are missing; it is null for texts without words.
    """
    signed = keep(sign(docs), "signatures")
    texts = keep(signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")),
                 "distinct-texts")
    banded = texts.select("text_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = keep(banded.join(shared, "band"), "shared-bands")
    sharing = keep(members.select("text_key").distinct(), "sharing-texts")
    whole = docs.filter("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    runs = keep(_with_occurrences(
        possible(whole, "text_key", sharing).join(sharing, "text_key", "left_semi")  # the rest is never shuffled
        .groupBy("text_key").agg(F.first("text").alias("text"))), "shared-runs")

    # The document that shares its bands with the most others is the likeliest centre of a group.
    reach = members.groupBy("text_key").agg(F.sum("size").alias("reach"))
    members = keep(members.select("band", "text_key").join(reach, "text_key"), "members")
    centres = members.groupBy("band").agg(F.max(F.struct("reach", "text_key"))["text_key"].alias("a"))
    pairs = members.join(centres, "band").select("a", F.col("text_key").alias("b")).filter("a != b").distinct()
    links = keep(verified(pairs, runs, least), "near-links")
    links = keep(links.unionByName(_links_apart(members, links, runs, least)), "near-links")

    named = texts.select("text_key", "doc_id").join(
        connected_components(links).withColumnRenamed("node", "text_key"), "text_key", "left")
    named = keep(named.withColumn("component", F.coalesce("component", "text_key")), "components")
    classes = named.join(named.groupBy("component").agg(F.min("doc_id").alias("class_id")), "component")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    return rows.join(classes.select("text_key", "class_id", "component"), "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"), "component")


def _links_apart(members: DataFrame, links: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """Links between documents that share a band and that ``links`` leave in different components.

    A band's main part is that of its centre.  The documents outside it are
    compared with all others of the band, block by block, and only links leave a
    block, so neither memory nor output grows with the pairs of a large group.
    """
    groups = connected_components(links).withColumnRenamed("node", "text_key")
    grouped = members.join(groups, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    mixed = (grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.max(F.struct("reach", "text_key", "component"))["component"].alias("main"))
             .filter("low != high").drop("low", "high"))
    apart = keep(grouped.join(mixed, "band").withColumn("outside", F.col("component") != F.col("main")), "apart")
    blocks = apart.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("all_blocks"),
                                       F.ceil(F.count_if("outside") / BLOCK).alias("outside_blocks"))
    placed = apart.join(blocks, "band").join(runs, "text_key")
    own = F.xxhash64("text_key")

    def dealt(rows: DataFrame, outside: bool) -> DataFrame:
        """Rows with the number of each pair of blocks they take part in."""
        mine, other = ("outside_blocks", "all_blocks") if outside else ("all_blocks", "outside_blocks")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        block = F.pmod(own, F.col(mine))
        rows = rows.select("*", block.alias("block"), every.alias("other"))
        pair = ("block", "other") if outside else ("other", "block")
        return rows.select("band", F.col(pair[0]).alias("i"), F.col(pair[1]).alias("j"), F.lit(outside).alias("asks"),
                           "text_key", "component", "runs")

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        keys, parts = table["text_key"].to_numpy(), table["component"].to_numpy()
        sets = _sets(table["runs"])
        others = np.flatnonzero(~asks)
        sizes = np.array([len(sets[o]) for o in others])
        known, number = np.unique(np.concatenate([sets[o] for o in others]), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        found = []
        for one in np.flatnonzero(asks):
            holds = np.zeros(len(known), np.int64)
            at = np.searchsorted(known, sets[one])
            at[at == len(known)] = 0
            holds[at[known[at] == sets[one]]] = 1
            common = np.add.reduceat(holds[number], starts)
            near = (common >= least * (sizes + len(sets[one]) - common)) & (parts[others] != parts[one])
            _, first = np.unique(parts[others[near]], return_index=True)  # one link joins two components
            found += [(keys[one], keys[o]) for o in others[near][first]]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (dealt(placed.filter("outside"), True).unionByName(dealt(placed, False))
            .groupBy("band", "i", "j").applyInArrow(compare, "a long, b long").distinct())


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id")
