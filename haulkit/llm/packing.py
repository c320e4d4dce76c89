"""Packing tokenised documents into fixed windows by best-fit decreasing.

Every task packs the documents of its own partition, so nothing is shuffled
and a retried task repeats its own result.  A document is tokenised, closed
with an end-of-text id and cut into full windows; what is left over is placed,
longest first, into the open window it fits most tightly.  A segment tree over
remaining capacities finds that window.  Gaps that stay are filled by cutting
pieces of the emptiest windows, and the one window that cannot be filled is
split at powers of two, which need no padding.

Defined results: a null text counts as empty and gives the end id alone; a
null or repeated ``doc_id`` is carried through row by row; an empty table
gives no pieces; further columns are ignored.
"""

from __future__ import annotations

import functools
import os
import string
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulkit.llm.storage import read_table

WINDOW = 2048
END_ID = 1
#: Gaps shorter than this stay as padding: filling them would leave crumbs of text.
LEAST_PIECE = 32
#: Leftovers of this many ids are packed together, which bounds a task's memory.
BLOCK_IDS = 4_000_000
#: Distinct words whose ids a Python worker remembers.
WORD_CACHE = 600_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
ID_BYTES = 4


class WordIds(dict):
    """Token ids of words, as bytes, found once per word.

    The vocabulary's tokenizer never joins text across white space, letters
    never join punctuation, and case is folded, so the ids of a text are those
    of its words in a row, and most words recur.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer
        self.by_bytes = split is not None and [part for part, _ in split.pre_tokenize_str("é")] == [_byte_letters("é")]

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(string.punctuation)
        if "<|" in word:  # may hold the text of a special token
            coded = _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif body and body != word and body[-1].isalnum():
            coded = self[body] + self[word[len(body):]]
        elif word.isalpha() and (word.isascii() or self.by_bytes and max(word) <= "\xff"):
            low = word.lower()
            coded = self[low] if low != word else _as_bytes([t.id for t in self.model.tokenize(_byte_letters(word))])
        else:
            coded = _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = coded
        return coded

    def of_text(self, text: str | None) -> bytes:
        if len(self) > WORD_CACHE:
            self.clear()
        words = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


#: Byte-level vocabularies write each byte of a text as a character; bytes that do not print follow after U+00FF.
_UNPRINTED = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def _byte_letters(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(_UNPRINTED)


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One memory of words per Python worker, which serves many tasks."""
    return WordIds(tokenizer_json)


class CapacityTree:
    """Open windows by remaining capacity; finds the tightest that still fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the smallest capacity >= ``need``."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.windows[capacity].pop()


# A piece is (doc_id, start, ids, doc_tokens); a window is a list of pieces.
Piece = tuple


def best_fit_decreasing(pieces: list[Piece], window: int) -> tuple[list[list[Piece]], list[int]]:
    """Windows of whole pieces, and the free ids of each."""
    tree, windows, free = CapacityTree(window), [], []
    for piece in sorted(pieces, key=lambda p: (-len(p[2]), p[0] is None, p[0] or 0, p[1])):
        size = len(piece[2]) // ID_BYTES
        found = tree.take_tightest(size)
        if found is None:
            found = window, len(windows)
            windows.append([])
            free.append(window)
        capacity, at = found
        windows[at].append(piece)
        free[at] = capacity - size
        if free[at]:
            tree.put(free[at], at)
    return windows, free


def _cut(piece: Piece, ids: int) -> tuple[Piece, Piece]:
    doc_id, start, coded, total = piece
    return (doc_id, start, coded[: ids * ID_BYTES], total), (doc_id, start + ids, coded[ids * ID_BYTES:], total)


def fill_gaps(windows: list[list[Piece]], free: list[int], window: int, least: int) -> list[list[Piece]]:
    """Cut pieces of the emptiest windows into the gaps of the fullest."""
    gaps = sorted((w for w in range(len(windows)) if free[w] >= least), key=lambda w: free[w])
    while len(gaps) > 1:
        taker, donor = gaps[0], gaps[-1]
        piece = windows[donor].pop()
        size = len(piece[2]) // ID_BYTES
        moved = min(size, free[taker])
        if moved < size:
            rest, piece = _cut(piece, size - moved)
            windows[donor].append(rest)
        windows[taker].append(piece)
        free[taker] -= moved
        free[donor] += moved
        if free[taker] < least:
            gaps.pop(0)
        if not windows[donor]:
            gaps.pop()
    kept = [w for i, w in enumerate(windows) if w and i not in gaps]
    return kept + [part for i in gaps for part in split_at_powers(windows[i])]


def split_at_powers(pieces: list[Piece]) -> list[list[Piece]]:
    """Split one window's pieces into sequences whose lengths are powers of two."""
    left = sum(len(p[2]) for p in pieces) // ID_BYTES
    parts, queue = [], list(reversed(pieces))
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            piece = queue.pop()
            if (size := len(piece[2]) // ID_BYTES) > room:
                piece, rest = _cut(piece, room)
                queue.append(rest)
                size = room
            part.append(piece)
            room -= size
        parts.append(part)
    return parts


def _emit(sequences: Iterable[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for doc_id, start, coded, total in pieces:
            size = len(coded) // ID_BYTES
            rows.append((doc_id, start, size, coded, total, sequence_id, offset))
            offset += size
    columns = list(zip(*rows, strict=True)) or [()] * 7
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID,
                   least_piece: int = LEAST_PIECE, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers; ``start`` counts the document's ids before it, ``doc_tokens`` all
    of them.  Sequences are gapless from offset 0 and at most ``window`` long.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = word_ids(vocabulary.value), _as_bytes([end_id])
        next_id = TaskContext.get().partitionId() << 32
        left: list[Piece] = []
        held = 0

        def close() -> list[list[Piece]]:
            return fill_gaps(*best_fit_decreasing(left, window), window, least_piece)

        for batch in batches:
            for begin in range(0, batch.num_rows, 256):  # a few documents' ids at a time
                rows = batch.slice(begin, 256)
                full = []
                for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
                    coded = known.of_text(text) + end
                    total = len(coded) // ID_BYTES
                    whole = total - total % window
                    full += [[(doc_id, at, coded[at * ID_BYTES:(at + window) * ID_BYTES], total)]
                             for at in range(0, whole, window)]
                    if whole < total:
                        left.append((doc_id, whole, coded[whole * ID_BYTES:], total))
                        held += total - whole
                if held >= block_ids:
                    full += close()
                    left, held = [], 0
                if full:
                    yield _emit(full, next_id)
                    next_id += len(full)
        if left:
            yield _emit(close(), next_id)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 ids, with a checksum per piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
