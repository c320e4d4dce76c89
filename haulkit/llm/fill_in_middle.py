"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut twice, into a prefix, a middle and a suffix, and written with the
middle last: as prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``).  Cuts fall between lines, characters or bytes; a byte cut inside a
character moves to that character's start.

Texts stay UTF-8 bytes throughout.  An index lists only the characters of more
than one byte, with the bytes they have in excess.  A binary search in it turns
byte positions into character positions and back, so plain ASCII costs nothing.

Defined results: null and empty texts, and texts that hold a mark themselves, stay
``plain``; each row is cut by the hash of its ``doc_id`` (null: an empty id), so
repeated rows are cut alike; an empty table gives no rows; further columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.storage import read_table

#: Texts indexed together.
TEXTS = 1000


@dataclass(frozen=True)
class Marks:
    """Strings that begin the parts of a rearranged text."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class CharacterIndex:
    """Byte and character positions of UTF-8 ``data``."""

    def __init__(self, data: np.ndarray) -> None:
        self.at_byte = np.flatnonzero(data >= 0xC0)
        first = data[self.at_byte]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.at_character = self.at_byte - self.excess[:-1]

    def characters(self, at_byte: np.ndarray) -> np.ndarray:
        """Characters before each byte; inside a character, those before it."""
        before = np.searchsorted(self.at_byte, at_byte)
        starts = np.concatenate([[0], self.at_character])
        return np.maximum(at_byte - self.excess[before], starts[before])

    def bytes(self, at_character: np.ndarray) -> np.ndarray:
        """The first byte of each character."""
        return at_character + self.excess[np.searchsorted(self.at_character, at_character)]


def draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id, from the hash of seed and id."""
    hashes = (sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(b"".join(hashes), ">u4").reshape(-1, 4).astype(np.int64)


def cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, drawn: np.ndarray, unit: str,
         index: CharacterIndex) -> tuple[np.ndarray, np.ndarray]:
    """(units of each text, its two cuts as byte positions of ``data``, the smaller first)."""
    if unit == "line":
        breaks = np.flatnonzero(data == 10) + 1
        first, last = np.searchsorted(breaks, starts, "right"), np.searchsorted(breaks, ends, "right")
        open_end = (ends > starts) & (np.where(last > first, breaks[last - 1] if len(breaks) else 0, starts) < ends)
        units = last - first + open_end
    elif unit == "character":
        first = index.characters(starts)
        units = index.characters(ends) - first
    elif unit == "byte":
        units = ends - starts
    else:
        raise ValueError(f"unit must be line, character or byte, not {unit!r}")
    picked = np.sort(drawn[:, :2] % (units + 1)[:, None], axis=1)
    if unit == "line":
        whole = (picked > (last - first)[:, None]) | (picked == 0)  # no line break ends these
        at = np.where(picked == 0, starts[:, None], ends[:, None])
        if len(breaks):
            at = np.where(whole, at, breaks[np.where(whole, 0, first[:, None] + picked - 1)])
    elif unit == "character":
        at = index.bytes(first[:, None] + picked)
    else:
        at = index.bytes(index.characters(starts[:, None] + picked))
    return units, at


def fill_in_middle(docs: DataFrame, unit: str = "line", percent: int = 100, spm_percent: int = 50, seed: int = 7,
                   marks: Marks = Marks()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of each row of ``docs`` (doc_id, text).

    ``n`` counts the text's units.  ``percent`` of the documents are rearranged, ``spm_percent``
    of these with the suffix first.
    """
    p, s, m = (x.encode() for x in (marks.prefix, marks.suffix, marks.middle))

    def rearrange(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])  # own buffers, from their start
        _, offsets, values = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        starts, ends = ends[:-1], ends[1:]
        data = np.frombuffer(values or b"", np.uint8)
        index, drawn = CharacterIndex(data), draws(ids.to_pylist(), seed)
        units, at = cuts(data, starts, ends, drawn, unit, index)
        characters = index.characters(np.column_stack([starts, at]))
        lengths = np.diff(characters, axis=1)
        whole, forms, outputs = data.tobytes(), [], []
        moved, suffix_first = drawn[:, 2] % 100 < percent, drawn[:, 3] % 100 < spm_percent
        for row, (a, b, c, d) in enumerate(np.column_stack([starts, at, ends]).tolist()):
            text = whole[a:d]
            if not text or not moved[row] or p in text or s in text or m in text:
                forms.append("plain")
                outputs.append(text)
            elif suffix_first[row]:
                forms.append("spm")
                outputs.append(b"".join((s, whole[c:d], p, whole[a:b], m, whole[b:c])))
            else:
                forms.append("psm")
                outputs.append(b"".join((p, whole[a:b], s, whole[c:d], m, whole[b:c])))
        plain = np.array([f == "plain" for f in forms], bool)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(units, pa.int64()), pa.array(forms, pa.string()), pa.array(lengths[:, 0], pa.int64(), mask=plain),
             pa.array(lengths[:, 1], pa.int64(), mask=plain), pa.array(outputs, pa.binary()).cast(pa.string(), safe=False)],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS):
                part = batch.slice(begin, TEXTS)
                yield rearrange(part["doc_id"], part["text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(f"\\Q{x}\\E" for x in (marks.prefix, marks.suffix, marks.middle)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut by lines, with digests of the output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    digest = [F.sha2(F.encode(text, "UTF-8"), 256).alias(name) for text, name in (
        (F.col("output"), "output_sha256"), (original_text(F.col("output"), F.col("form")), "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digest)
