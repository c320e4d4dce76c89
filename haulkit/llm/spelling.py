"""Group the spellings of a word over a whole collection.

Two words are near if they differ by one inserted, deleted or replaced character.
A word's form is its most frequent near word, if that is clearly more frequent; the
last form of the chain that begins at a word is its root.

Letters are first hashed to a few symbols.  A reduced word has few enough neighbours
to list them all, and those that are reduced words of the vocabulary themselves are
joined with it.  The words behind each match are then compared letter by letter, so
the result is exact.  A bitmap of fixed size drops most neighbours that no word has
before anything is shuffled.

Defined results: null and empty texts have no words; a text counts as often as its
row is repeated; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.llm.bitmap import PART_BYTES, SLOTS, bitmap
from haulkit.llm.shingles import mix
from haulkit.llm.storage import keep

#: Maximal runs of these letters are words.
LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A form is at least this many times as frequent as its variants.
CLEARLY = 2
SYMBOLS = 8
#: Neighbours listed together.
NEIGHBOURS_AT_ONCE = 2 ** 21

_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 2 ** 64))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words in ``docs`` (text); only A to Z are lower-cased."""
    written = (docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
               .filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")))
    return (written.groupBy(F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word"))
            .agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def reduce_words(words: list[str]) -> np.ndarray:
    """Symbols of words of equal length, a row for each."""
    letters = np.array(words).view(np.uint32).reshape(len(words), -1)
    return mix(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)


def keys_of(symbols: np.ndarray) -> np.ndarray:
    """A hash of each reduced word."""
    return mix((symbols * _powers(symbols.shape[1])).sum(1, dtype=np.uint64))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE, np.uint64), dtype=np.uint64)


def neighbour_keys(symbols: np.ndarray) -> np.ndarray:
    """Hashes of each reduced word and of all that one edit makes of it, with repeats."""
    rows, length = symbols.shape
    power = _powers(length + 1)
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    before = np.zeros((rows, length + 1), np.uint64)
    np.cumsum(symbols * power[:-1], axis=1, dtype=np.uint64, out=before[:, 1:])
    whole = before[:, -1:]
    after = whole - before
    deleted = before[:, :-1] + after[:, 1:] * _UNBASE
    inserted = (before + after * np.uint64(_BASE))[:, :, None] + power[:, None] * every
    replaced = (whole - symbols * power[:-1])[:, :, None] + power[:-1, None] * every
    return mix(np.concatenate([whole, deleted, inserted.reshape(rows, -1), replaced.reshape(rows, -1)], axis=1))


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Numbers of words of equal length, few enough to list their neighbours together."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        step = max(1, NEIGHBOURS_AT_ONCE // (2 * (SYMBOLS + 1) * (length + 1)))
        yield from (at[i:i + step] for i in range(0, len(at), step))


def _with_keys(words: DataFrame) -> DataFrame:
    """(key, word, n): each word with the hash of its reduced form."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, keys = batch["word"].to_pylist(), np.zeros(batch.num_rows, np.uint64)
            for at in _by_length(listed):
                keys[at] = keys_of(reduce_words([listed[i] for i in at]))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch["word"], batch["n"]], names=["key", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "key long, word string, n long")


def _all_bits(keys: DataFrame) -> np.ndarray:
    """The whole bitmap of the keys, 8 MiB."""
    bits = np.zeros(SLOTS // 8, np.uint8)
    for part in bitmap(keys, "key").collect():
        begin = (part["part"] - 1) * PART_BYTES
        bits[begin:begin + PART_BYTES] = np.frombuffer(part["bits"], np.uint8)
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for each ordered pair of near words in ``words`` (key, word, n)."""
    present = words.sparkSession.sparkContext.broadcast(_all_bits(words))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch["word"].to_pylist()
            for at in _by_length(listed):
                keys = neighbour_keys(reduce_words([listed[i] for i in at]))
                slot = keys & np.uint64(SLOTS - 1)
                some = present.value[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
                row, column = np.nonzero(some)
                found = keys[row, column]
                order = np.lexsort((found, row))
                row, found = row[order], found[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[new].view(np.int64)), batch["word"].take(pa.array(at[row[new]]))], names=["key", "word"])

    asks = words.select("word").mapInArrow(run, "key long, word string")
    others = words.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # A word asks for many keys, which Spark's size estimate does not know: it would send them all to the driver.
    return asks.join(others.hint("merge"), (asks["key"] == others["key"]) & (F.levenshtein("word", "other", 1) == 1)).drop("key")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of each word with a form (word, form); every step doubles the part of a chain that is followed."""
    ahead = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = keep(ahead.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_spellings(words: DataFrame, clearly: float = CLEARLY) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each distinct word in ``words`` (word, n)."""
    words = keep(_with_keys(words), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    is_form = -F.col("best.less") >= clearly * F.col("n")
    grouped = keep(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    return grouped.join(_roots(grouped.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
