"""Toxicity of texts from a weighted lexicon.

Texts are folded first: case, look-alike letters of other scripts and digits
that stand for letters.  One Aho-Corasick automaton then finds every lexicon
term, and every exception phrase that makes the terms inside it harmless.  The
summed weight is related to the text's length and turned into a score.

The lexicon is learned from labelled texts.  A term is a word or the beginning
of one, as inflected languages need.  Its weight is the log of how much more often it
occurs in toxic texts.  A term counts only if it follows many different words
there: the words of one often copied toxic text do not.

Defined results: null and empty texts score like a text without any term; rows
with a null ``doc_id`` are scored and never learned from; repeated rows are
scored row by row, and a document labelled twice is toxic if either label says
so; without labels of both kinds every score is 0; an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.storage import keep, read_table

#: Cyrillic and Greek letters that look like Latin ones, and what they stand for.
LOOK_ALIKES = str.maketrans("аеорсухіјѕһԁԛԝвкмнтαεοριντυκχ", "aeopcyxijshdqwbkmhtaeopivtukx")
#: Digits and signs written for letters inside words.
WRITTEN_FOR = str.maketrans("013457@$", "oieastas")
#: Harmless phrases with words that are insults elsewhere.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "trash bag", "pond scum", "sore loser rule")

#: Labelled documents to learn from, about; more are thinned evenly by their id.
SAMPLE = 20_000
#: Lengths of the word beginnings that can be terms.
STEMS = (4, 5, 6)
LEAST_DOCS = 5
LEAST_CONTEXTS = 8
#: Log of how many times more often than in clean texts a term must occur.
LEAST_WEIGHT = 3.0

_WORD = re.compile(r"[^\W_]+")
_SIGN = re.compile(r"[0-9@$]")
_LETTER = re.compile(r"[^\W\d_]")
#: Words with such signs; the look-behind spares a try from each letter of every word.
_MIXED = re.compile(r"(?<![^\W_])[^\W_]*[0-9@$][\w@$]*")
_ASCII_WORDS = {code: chr(code) if chr(code).isalnum() else " " for code in range(128)}


class Lexicon(NamedTuple):
    """Terms with weights, and the line that turns log density into log odds."""

    weights: dict[str, float]  # "word" or "stem*"
    slope: float
    intercept: float
    exceptions: tuple[str, ...] = EXCEPTIONS


def fold(text: str | None) -> str:
    """The words of ``text`` in plain letters, with a space before and after each."""
    text = text or ""
    if text.isascii():
        text = text.lower()
    else:
        text = unicodedata.normalize("NFKC", text).lower().translate(LOOK_ALIKES)
    if _SIGN.search(text):
        text = _MIXED.sub(lambda m: m[0].translate(WRITTEN_FOR) if _LETTER.search(m[0]) else m[0], text)
    words = text.translate(_ASCII_WORDS).split() if text.isascii() else _WORD.findall(text)
    return f" {' '.join(words)} ".replace("l", "i")  # 1 may stand for either


class Terms(dict):
    """The terms that a word can match, made once per word."""

    def __missing__(self, word: str) -> tuple[str, ...]:
        terms = self[word] = (word, *(word[:n] + "*" for n in STEMS if len(word) >= n))
        return terms


class Matcher:
    def __init__(self, lexicon: Lexicon):
        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            pattern = fold(term.rstrip("*"))[:-1 if term.endswith("*") else None]
            self.automaton.add_word(pattern, (len(pattern), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        self.automaton.make_automaton()

    def weigh(self, folded: str) -> float:
        """Summed weight of the terms found, the strongest for each word."""
        found: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        return sum(w for at, w in found.items() if not any(a <= at < b for a, b in harmless))


def density(weight: float, folded: str) -> float:
    """Log of the weight by length; the constants keep very short texts from extremes."""
    return math.log((weight + 0.1) / (folded.count(" ") + 50))


def _map_texts(docs: DataFrame, make: Callable[[], Callable[[list[dict]], dict[str, list]]], schema: str) -> DataFrame:
    """Rows that ``make()``'s function gives for each batch, in Spark's tasks."""
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = pa.schema([(n, kinds[t]) for n, t in (x.split() for x in schema.split(", "))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            yield pa.RecordBatch.from_pydict(work(batch.to_pylist()), schema=fields)

    return docs.mapInArrow(run, schema)


def _count_terms(rows: list[dict]) -> dict[str, list]:
    counts, terms_of = {0: Counter(), 1: Counter()}, Terms()
    for row in rows:
        counts[row["toxic"]].update(set(chain.from_iterable(map(terms_of.__getitem__, fold(row["text"]).split()))))
    terms = [t for t in counts[1]] + [t for t in counts[0] if t not in counts[1]]
    return {"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]}


def _contexts(known: frozenset[str]) -> Callable[[list[dict]], dict[str, list]]:
    def work(rows: list[dict]) -> dict[str, list]:
        pairs, terms_of = set(), Terms()
        for row in rows:
            before = ""
            for word in fold(row["text"]).split():
                pairs.update((t, before) for t in terms_of[word] if t in known)
                before = word
        return {"term": [t for t, _ in pairs], "before": [b for _, b in pairs]}
    return work


def fit_line(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, by Newton's method."""
    design = np.stack([x - x.mean(), np.ones_like(x)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) / len(y) - ridge * beta
        curvature = (design * (p * (1 - p))[:, None]).T @ design / len(y) + ridge * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1] - beta[0] * x.mean())


def learn_lexicon(labelled: DataFrame) -> Lexicon | None:
    """Terms, weights and scale from a bounded table of (text, toxic 0/1)."""
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return None
    counts = (_map_texts(labelled, lambda: _count_terms, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    def weight(toxic: Column, clean: Column) -> Column:
        return F.log((toxic + 0.5) / (sizes[1] + 1)) - F.log((clean + 0.5) / (sizes[0] + 1))

    strong = keep(counts.filter((F.col("toxic") >= LEAST_DOCS)
                                & (weight(F.col("toxic"), F.col("clean")) >= LEAST_WEIGHT)), "toxic-terms")
    names = frozenset(r["term"] for r in strong.select("term").collect())
    varied = (_map_texts(labelled.filter("toxic = 1"), lambda: _contexts(names), "term string, before string")
              .distinct().groupBy("term").count().filter(F.col("count") >= LEAST_CONTEXTS))
    evidence = F.least("toxic", "count")  # copies of one text add documents, not contexts
    weights = {r["term"]: r["weight"] for r in strong.join(varied, "term").select(
        "term", weight(evidence, F.col("clean")).alias("weight")).filter(F.col("weight") >= LEAST_WEIGHT).collect()}
    draft = Lexicon(weights, 1.0, 0.0)

    def measure() -> Callable[[list[dict]], dict[str, list]]:
        matcher = Matcher(draft)

        def work(rows: list[dict]) -> dict[str, list]:
            folded = [fold(r["text"]) for r in rows]
            return {"x": [density(matcher.weigh(t), t) for t in folded], "toxic": [r["toxic"] for r in rows]}
        return work

    points = _map_texts(labelled, measure, "x double, toxic int").toPandas()
    slope, intercept = fit_line(points["x"].to_numpy(), points["toxic"].to_numpy(float))
    return Lexicon(weights, slope, intercept)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` labelled texts at most, chosen evenly by document id."""
    usable = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by ``sample``
    return keep(texts.select("text", "toxic"), "labelled-texts")


def score_toxicity(docs: DataFrame, lexicon: Lexicon | None, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic`` (0 or 1, from ``threshold`` on)."""
    if lexicon is None:
        return docs.withColumns({"toxicity": F.lit(0.0), "toxic": F.lit(0)})

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for batch in texts:
            folded = (fold(t.as_py()) for t in batch)
            logits = (lexicon.intercept + lexicon.slope * density(matcher.weigh(t), t) for t in folded)
            yield pa.array([1 / (1 + math.exp(-max(-30.0, min(30.0, z)))) for z in logits], pa.float64())

    score.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn("toxicity", F.arrow_udf(score, "double")("text")).withColumn(
        "toxic", (F.col("toxicity") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, with the lexicon learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    lexicon = learn_lexicon(labelled_sample(docs, read_table(spark, tables_dir, "labels")))
    scored = score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("toxicity").alias("score"), F.col("toxic").alias("predicted"))
