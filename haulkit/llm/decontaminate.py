"""Finding benchmark questions in documents, also with other names and numbers.

Numbers, units and names become typed placeholders, so a question that was
only given new values keeps its template.  A capitalised word that may just open
a sentence counts both as a word and as a name.  Runs of template words are hashed
and joined.  A document leaks an item if one place in it holds enough of the
item's runs and the values in the placeholders agree there: one value of the
item must stand for one value of the document.

A fixed-size bitmap of the benchmark's hashes drops nearly all runs of the
documents before the join, however large the benchmark is.

Defined results: null and empty texts leak nothing and are not leaked; items
shorter than a run are ignored, since ordinary prose holds them; repeated rows
are reported once; a null id is reported as null; empty tables give no rows;
further columns are ignored.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.shingles import window_hashes
from haulkit.llm.storage import keep, read_table

RUN = 5
#: Share of an item's runs that a document must hold.
LEAST_COVERAGE = 0.5
#: Share of placeholders whose values must agree.
LEAST_AGREEMENT = 0.5
BITMAP_BITS = 1 << 24

#: Units that may follow a number.
UNITS = ("km", "cm", "mm", "kg", "mg", "lb", "oz", "ft", "mph", "kmh", "ml", "km/h", "miles", "meters", "metres", "hours",
         "minutes", "seconds", "days", "weeks", "dollars", "euros", "cents", "percent", "grams", "liters", "litres")
#: Capital letters; ``re`` tests those beyond U+FFFF one by one, which would slow down every character.
_UPPER = "".join(c for c in map(chr, range(0x10000)) if c.isalpha() and c.isupper())
_LOWER = rf"[^\W\d_{_UPPER}]"
_NAME = rf"[{_UPPER}]{_LOWER}+(?![^\W\d_])"
#: A name inside a sentence, a capitalised word elsewhere, or a number with its unit.
_SLOT = re.compile(rf"((?:(?<={_LOWER} )|(?<=[,;] )){_NAME})|((?<![^\W_]){_NAME})|([0-9](?:[0-9.,]*[0-9])?)(?: ?("
                   + "|".join(re.escape(u) for u in sorted(UNITS, key=len, reverse=True)) + r")(?![A-Za-z]))?")
#: Marks a capitalised word that may be a name.
_OPENER = b"\x04"
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 1 <= c <= 4 else 32 for c in range(256))


def templates(text: str | None) -> list[tuple[list[bytes], list[str]]]:
    """Lower-case words of ``text`` with placeholders, and the placeholders' values in order.

    The first template has words, the second names where a capitalised word may
    be either; both have the same number of words.
    """
    values: list[str] = []
    all_values: list[str] = []

    def slot(found: re.Match) -> str:
        name, opener, number, unit = found.groups()
        if opener:
            all_values.append(opener)
            return f" \x04{opener} "
        new = [x for x in (name, number, unit) if x]
        values.extend(new)
        all_values.extend(new)
        return " \x01 " if name else " \x02  \x03 " if unit else " \x02 "

    raw = unicodedata.normalize("NFC", text or "")
    for mark in "\x01\x02\x03\x04":
        raw = raw.replace(mark, "")
    marked = _SLOT.sub(slot, raw).lower().encode("utf-8", "replace").translate(_PLAIN)
    words = marked.replace(_OPENER, b"").split()
    return [(words, values), ([b"\x01" if w[:1] == _OPENER else w for w in marked.split()], all_values)]


def _runs(texts: DataFrame, columns: list[str], bitmap: np.ndarray | None) -> DataFrame:
    """``columns`` with position, hash and placeholder values of each run that may be in ``bitmap``."""
    fields = pa.schema([*((c, pa.int64()) for c in columns), ("position", pa.int64()), ("run", pa.int64()),
                        ("runs", pa.int64()), ("values", pa.list_(pa.string()))])
    shared = None if bitmap is None else texts.sparkSession.sparkContext.broadcast(bitmap)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                both = list(zip(*map(templates, part["text"].to_pylist()), strict=True))
                literal = None
                for made in both:
                    runs, owner, position = window_hashes([w for w, _ in made], RUN, whole_short=False)
                    total = np.bincount(owner, minlength=len(made))
                    hit = np.ones(len(runs), bool) if literal is None else runs != literal
                    literal = runs
                    if shared is not None:
                        bits = runs % np.uint64(BITMAP_BITS)
                        hit &= (shared.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    runs, owner, position = runs[hit], owner[hit], position[hit]
                    slots: dict[int, list[int]] = {}
                    values = []
                    for text, at in zip(owner.tolist(), position.tolist(), strict=True):
                        words, found = made[text]
                        if text not in slots:  # how many placeholders stand before each word
                            slots[text] = [0, *np.cumsum([len(w) == 1 and w[0] <= 3 for w in words]).tolist()]
                        values.append(found[slots[text][at]:slots[text][at + RUN]])
                    yield pa.RecordBatch.from_arrays(
                        [*(part[c].take(pa.array(owner)) for c in columns), pa.array(position),
                         pa.array(runs.view(np.int64)), pa.array(total[owner]), pa.array(values, pa.list_(pa.string()))],
                        schema=fields)

    schema = ", ".join(f"{c} long" for c in columns) + ", position long, run long, runs long, values array<string>"
    return texts.select(*columns, "text").mapInArrow(find, schema)


def _bitmap(runs: DataFrame) -> np.ndarray:
    """Bits of all hashes; at most ``BITMAP_BITS`` / 8 bytes reach the driver."""
    bit = F.pmod("run", F.lit(BITMAP_BITS))  # the same bits as of the unsigned number
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    parts = (runs.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    for row in parts.collect():
        bits = np.frombuffer(row["bits"], np.uint8)
        bitmap[(row["part"] - 1) * len(bits):][:len(bits)] = bits
    return bitmap


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE,
               least_agreement: float = LEAST_AGREEMENT) -> DataFrame:
    """(doc_id, text_key, item_id, coverage, agreement) of each item that a document leaks.

    ``text_key`` is ``xxhash64(text)``: with ``doc_id`` it names the document's row.
    """
    items = keep(_runs(benchmark.select(F.col("item_id").cast("long"), "text"), ["item_id"], None), "benchmark-runs")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    held = _runs(texts, ["doc_id", "text_key"], _bitmap(items)).select(
        "doc_id", "text_key", F.col("position").alias("at"), "run", "values")
    item_runs = items.select("item_id", "position", "run", "runs", F.col("values").alias("own"))
    matches = keep(held.join(item_runs, "run"), "benchmark-matches")
    pair = ["doc_id", "text_key", "item_id"]
    likely = _covered(matches, pair, least_coverage).drop("coverage")
    matches = matches.join(likely, _same(matches, likely, pair), "left_semi")
    matches = keep(matches.select("*", F.explode(_places()).alias("place")).select("*", "place.*").drop("place"),
                   "benchmark-places")
    place = [*pair, "width", "number"]
    covered = _covered(matches, place, least_coverage)
    pairs = matches.select(*place, F.explode(F.arrays_zip("own", "values")).alias("slot"))
    agreeing = (pairs.groupBy(*place, "slot.own", "slot.values").agg(F.count("*").alias("n"))
                .groupBy(*place, "own").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
                .groupBy(*place).agg((F.sum("most") / F.sum("n")).alias("agreement")))
    left, right = covered.alias("c"), agreeing.alias("a")
    return (left.join(right, _same(left, right, place, "c.", "a."), "left")
            .select(*[F.col(f"c.{c}").alias(c) for c in pair], "coverage",
                    F.coalesce("agreement", F.lit(1.0)).alias("agreement"))
            .filter(F.col("agreement") >= least_agreement)
            .groupBy(*pair).agg(F.max(F.struct("coverage", "agreement")).alias("best"))
            .select(*pair, "best.coverage", "best.agreement"))


def _same(left: DataFrame, right: DataFrame, columns: list[str], of_left: str = "", of_right: str = "") -> Column:
    """Equal ``columns``, nulls included."""
    same = F.lit(True)
    for column in columns:
        same &= left[of_left + column].eqNullSafe(right[of_right + column])
    return same


def _covered(matches: DataFrame, by: list[str], least: float) -> DataFrame:
    """``by`` and coverage of the groups that hold at least ``least`` of an item's runs."""
    return (matches.groupBy(*by, "position", "runs").agg(F.lit(1).alias("one"))
            .groupBy(*by).agg((F.count("*") / F.max("runs")).alias("coverage")).filter(F.col("coverage") >= least))


def _places() -> Column:
    """Places (width, number) in the document that a match belongs to, by where its item would start.

    An unchanged item has one start.  Added or missing words move the start, and
    moved sentences do so by up to the item's length, so starts are also grouped
    in half-overlapping stretches of half and of twice that length.
    """
    start, length = F.col("at") - F.col("position"), F.col("runs") + RUN - 1
    places = [(0, start)]
    for width, stretch in ((1, F.ceil(length / 2)), (2, 2 * length)):
        places += [(width, 2 * F.floor(start / stretch)), (width, 2 * F.floor(start / stretch + 0.5) + 1)]
    return F.array(*[F.struct(F.lit(w).alias("width"), n.cast("long").alias("number")) for w, n in places])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document leaks."""
    return find_leaks(read_table(spark, tables_dir, "documents"),
                      read_table(spark, tables_dir, "benchmark")).drop("text_key")
