"""How likely a text is under a network that guesses each word from both sides.

A small network reads the two words before and the two after a position and
predicts the word between.  The log-probabilities of all words of a document
add up to its score.  Frequent words have numbers of their own; all others
share numbers by their ending, and each has the part of its number's
probability that it has of the number's count.  The counts of all words stay in
a table, however many there are.  A number is predicted in two steps, its class
and then its place in the class, which keeps the network fast.

The more words the documents hold, the more of them get numbers of their own, and
the more numbers the others share: both grow with the cube root of the word count.
The copies of the network that tasks exchange thus stay small beside the documents.

Word counts and training cover all documents.  Every task trains a copy of the
network to predict each word of its own documents once; the copies are averaged,
weighted by how many words they saw; further rounds go on from there.

Defined results: null and empty texts have no words and score 0; words that were
never counted weigh as if seen once; repeated rows count each time; rows with a null ``doc_id`` are scored; an empty table gives
no rows; further columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, compress
from math import ceil, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.storage import keep, read_table

#: Classes of a network for few documents; there are as many numbers as the square of the classes.
CLASSES = 32
#: Numbers for each unit of the cube root of the word count.
GROWTH = 4
SIDES = (-2, -1, 1, 2)
WIDTH = 32
#: How often training predicts every word.
ROUNDS = 1
RATE = 0.15
BATCH = 1024
#: Words whose numbers a task remembers.
REMEMBERED = 500_000


def classes_for(words: int) -> int:
    """Classes of the network for documents that hold ``words`` words in all."""
    return max(CLASSES, ceil(sqrt(GROWTH * words ** (1 / 3))))


class WordNumbers(dict):
    """Numbers of the frequent words; others are numbered by their last two letters.

    An eighth of all numbers is shared; the last one stands for the outside of a text.
    """

    #: (word, count) of all words.
    counts: DataFrame | None = None
    #: Logarithm of each shared number's count; 0 for the numbers of single words.
    log_totals: np.ndarray | None = None

    def __init__(self, numbers: dict[str, int], classes: int = CLASSES):
        super().__init__(numbers)
        self.classes, self.outside = classes, classes ** 2 - 1
        self.endings = classes ** 2 // 8 - 1
        self.first_shared = self.outside - self.endings

    def __missing__(self, word: str) -> int:
        number = self.outside - 1 - crc32(word[-2:].encode("utf-8", "replace")) % self.endings
        if len(self) < REMEMBERED:
            self[word] = number
        return number


def split_words(texts: list[str | None]) -> list[list[str]]:
    return [(text or "").lower().split() for text in texts]


def number_words(words: list[list[str]], numbers: WordNumbers) -> tuple[np.ndarray, np.ndarray]:
    """All words' numbers with two outsiders after each text, and where each text begins."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = max(SIDES) + np.concatenate([[0], np.cumsum(sizes + max(SIDES))])
    numbered = np.full(starts[-1], numbers.outside, np.int32)
    inside = positions(starts)[0]
    numbered[inside] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int32, len(inside))
    return numbered, starts


def positions(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word's position and text."""
    sizes = np.diff(starts) - max(SIDES)
    text = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[:-1][text], text


class Network:
    """Parameters in one array, so that copies can be added up."""

    def __init__(self, classes: int = CLASSES, values: np.ndarray | None = None):
        self.classes = classes
        shapes = ((len(SIDES) * classes ** 2, WIDTH), (1, WIDTH), (WIDTH, classes), (classes, WIDTH), (WIDTH, classes), (2, classes))
        sizes = [a * b for a, b in shapes]
        if values is None:
            values = np.random.default_rng(1).normal(0, 0.1, sum(sizes)).astype(np.float32)
        self.values = values
        ends = np.cumsum(sizes)
        (self.around, self.bias, self.to_class, self.of_class, self.to_place, self.base) = (
            values[e - s:e].reshape(shape) for e, s, shape in zip(ends, sizes, shapes, strict=True))
        # Squared slopes so far: steps get smaller where there were many or large ones.
        (self.seen_around, self.seen_bias, self.seen_class, self.seen_of, self.seen_place, self.seen_base) = (
            np.full(shape, 1e-8, np.float32) for shape in shapes)

    @staticmethod
    def _shares(logits: np.ndarray) -> np.ndarray:
        if max(logits.max(), -logits.min()) > 60:  # only then can the exponentials overflow or all vanish
            logits -= logits.max(1, keepdims=True)
        shares = np.exp(logits, out=logits)
        shares /= shares.sum(1, keepdims=True)
        return shares

    def _forward(self, words: np.ndarray, at: np.ndarray) -> tuple:
        near = [words[at + side] + i * self.classes ** 2 for i, side in enumerate(SIDES)]
        context = self.around.take(near[0], 0)
        for n in near[1:]:
            context += self.around.take(n, 0)
        context += self.bias
        np.maximum(0, context, out=context)
        group, place = np.divmod(words[at], self.classes)
        inner = self.of_class.take(group, 0)
        inner += context
        np.maximum(0, inner, out=inner)
        return (near, context, inner, group, place, self._shares(context @ self.to_class + self.base[0]),
                self._shares(inner @ self.to_place + self.base[1]))

    def log_likelihood(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        *_, group, place, groups, places = self._forward(words, at)
        row = np.arange(len(at))
        return np.log(groups[row, group] + 1e-12) + np.log(places[row, place] + 1e-12)

    def learn(self, words: np.ndarray, at: np.ndarray, rate: float = RATE) -> None:
        """One step towards the words at the positions ``at``."""
        near, context, inner, group, place, groups, places = self._forward(words, at)
        row = np.arange(len(at))
        groups[row, group] -= 1
        places[row, place] -= 1
        to_inner = places @ self.to_place.T * (inner > 0)
        to_context = (groups @ self.to_class.T + to_inner) * (context > 0)
        n = np.float32(len(at))
        for values, seen, change in (
                (self.to_class, self.seen_class, context.T @ groups / n), (self.to_place, self.seen_place, inner.T @ places / n),
                (self.base, self.seen_base, np.stack([groups.sum(0), places.sum(0)]) / n),
                (self.bias, self.seen_bias, to_context.sum(0, keepdims=True) / n)):
            seen += change ** 2
            values -= rate * change / np.sqrt(seen)
        self._step(self.of_class, self.seen_of, group, to_inner / n, rate)
        to_context /= n
        for rows in near:
            self._step(self.around, self.seen_around, rows, to_context, rate)

    @staticmethod
    def _step(values: np.ndarray, seen: np.ndarray, rows: np.ndarray, changes: np.ndarray, rate: float) -> None:
        """Sum ``changes`` by their rows of ``values`` and follow them."""
        order = np.argsort(rows.astype(np.min_scalar_type(len(values))), kind="stable")  # short numbers are sorted much faster
        rows = rows[order]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        used, change = rows[starts], np.add.reduceat(changes.take(order, 0), starts)
        seen[used] += change ** 2
        values[used] -= rate * change / np.sqrt(seen[used])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) of every word of all documents."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for begin in range(0, batch.num_rows, 500):
                counts.update(chain.from_iterable(split_words(batch["text"].slice(begin, 500).to_pylist())))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "count"])

    parts = docs.select("text").mapInArrow(count, "word string, count long")
    return keep(parts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")


def frequent_words(docs: DataFrame) -> WordNumbers:
    """Numbers for the most frequent words of all documents, the most frequent first, and the counts of all words."""
    counts = count_words(docs)
    classes = classes_for(counts.agg(F.sum("count")).first()[0] or 0)
    numbers = WordNumbers({}, classes)
    top = [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(numbers.first_shared).collect()]
    numbers.update({word: i for i, word in enumerate(top)})
    numbers.counts, numbers.log_totals = counts, np.zeros(classes ** 2)
    ending = F.expr("right(word, 2)").alias("ending")
    number = (numbers.outside - 1 - F.crc32(F.col("ending").cast("binary")) % numbers.endings).alias("number")
    own = counts.sparkSession.createDataFrame([(word,) for word in top], "word string")
    shared = counts.join(own, "word", "left_anti").select(ending, "count").select(number, "count")
    for row in shared.groupBy("number").agg(F.sum("count").alias("total")).collect():
        numbers.log_totals[row["number"]] = np.log(row["total"])
    return numbers


def train(docs: DataFrame, numbers: WordNumbers, rounds: int = ROUNDS) -> Network:
    """The network after ``rounds`` of training on all of ``docs``."""
    spark, classes, network = docs.sparkSession, numbers.classes, Network(numbers.classes)
    for turn in range(rounds):
        start = spark.sparkContext.broadcast((dict(numbers), network.values))

        def learn(batches: Iterable[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            known, values = start.value
            known, own, seen = WordNumbers(known, classes), Network(classes, values.copy()), 0
            for batch in batches:
                for begin in range(0, batch.num_rows, 500):
                    words, starts = number_words(split_words(batch["text"].slice(begin, 500).to_pylist()), known)
                    at, _ = positions(starts)
                    draw = np.random.default_rng([turn, crc32(words.tobytes())])
                    at = draw.permutation(at)
                    for first in range(0, len(at), BATCH):
                        own.learn(words, at[first:first + BATCH])
                    seen += len(at)
            if seen:
                yield pa.RecordBatch.from_pydict({"weight": [float(seen)], "total": [(own.values * np.float64(seen)).tobytes()]})

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weight, total = 0.0, np.zeros(0)
            for batch in batches:
                for one, values in zip(batch["weight"], batch["total"], strict=True):
                    weight += one.as_py()
                    values = np.frombuffer(values.as_buffer())
                    total = total + values if len(total) else values
            if weight:
                yield pa.RecordBatch.from_pydict({"weight": [weight], "total": [total.tobytes()]})

        kind = "weight double, total binary"
        # Every executor core adds up its share of the copies, then one task the few sums.
        sums = docs.select("text").mapInArrow(learn, kind).repartition(spark.sparkContext.defaultParallelism).mapInArrow(add, kind)
        total = sums.repartition(1).mapInArrow(add, kind).first()
        if total is None:
            break
        network = Network(classes, (np.frombuffer(total["total"]) / total["weight"]).astype(np.float32))
    return network


def score_likelihood(docs: DataFrame, network: Network, numbers: WordNumbers) -> DataFrame:
    """doc_id, words, log_likelihood (summed) and mean_log_likelihood of each document.

    Documents are scored in blocks.  Each block asks once for the count of every
    word without a number of its own, so the join grows with the blocks' distinct
    words instead of with all words.
    """
    classes = numbers.classes
    shared = docs.sparkSession.sparkContext.broadcast((dict(numbers), network.values, numbers.log_totals))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values, log_totals = shared.value
        known, own = WordNumbers(known, classes), Network(classes, values)
        for turn, batch in enumerate(batches):
            totals, counts, asked = [np.zeros(0)], [np.zeros(0, np.int64)], []
            rare_counts = [np.zeros(0, np.int64)]
            for begin in range(0, batch.num_rows, 500):
                split = split_words(batch["text"].slice(begin, 500).to_pylist())
                words, starts = number_words(split, known)
                at, text = positions(starts)
                logs = [own.log_likelihood(words, at[i:i + BATCH]) for i in range(0, len(at), BATCH)]
                logs = np.concatenate([*logs, np.zeros(0)]) - log_totals[words[at]]
                rare = words[at] >= known.first_shared
                totals.append(np.bincount(text, logs, len(split)).astype(float))
                counts.append(np.bincount(text, minlength=len(split)))
                rare_counts.append(np.bincount(text[rare], minlength=len(split)))
                asked.append(pa.array(compress(chain.from_iterable(split), rare.tolist()), pa.string()))
            asked = pa.concat_arrays([*asked, pa.array([], pa.string())]).dictionary_encode()
            uses = asked.indices.to_numpy(zero_copy_only=False).astype("<i4")
            ends = np.cumsum(np.concatenate(rare_counts))
            block = TaskContext.get().partitionId() << 32 | turn
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), batch["doc_id"], pa.array(np.concatenate(counts)), pa.array(np.concatenate(totals)),
                 pa.array([uses[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)] if n else [], pa.binary()),
                 pa.array([asked.dictionary.to_pylist() if i == 0 else None for i in range(n)], pa.list_(pa.string()))],
                names=["block", "doc_id", "words", "total", "uses", "asked"])

    def finish(counted: pa.Table, scored: pa.Table) -> pa.Table:
        """Add the logarithms of the counts of the words that each document uses."""
        logs = np.zeros(counted.num_rows)
        logs[counted["place"].to_numpy()] = np.log(counted["count"].to_numpy())
        added = [logs[np.frombuffer(uses.as_buffer(), "<i4")].sum() for uses in scored["uses"]]
        total, count = scored["total"].to_numpy() + np.array(added, float), scored["words"].to_numpy()
        return pa.table({"doc_id": scored["doc_id"], "words": count, "log_likelihood": total,
                         "mean_log_likelihood": total / np.maximum(1, count)})

    scored = keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "block long, doc_id long, words long, total double, uses binary, asked array<string>"), "scored-blocks")
    asked = scored.select(F.col("block").alias("asking"), F.posexplode("asked").alias("place", "word"))
    counted = asked.join(numbers.counts, "word", "left").select("asking", "place", F.coalesce("count", F.lit(1)).alias("count"))
    return counted.groupBy("asking").cogroup(scored.drop("asked").groupBy("block")).applyInArrow(
        finish, "doc_id long, words long, log_likelihood double, mean_log_likelihood double")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, tables_dir, "documents")
    numbers = frequent_words(docs)
    return score_likelihood(docs, train(docs, numbers), numbers)
