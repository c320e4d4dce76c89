"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that it keeps itself, with the same columns; the last one returns packed token
sequences.  Between stages the documents are written to the cluster's shared
folder, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.decontaminate import find_leaks
from haulkit.llm.line_dedup import drop_boilerplate
from haulkit.llm.near_duplicates import near_duplicate_classes
from haulkit.llm.packing import pack_documents
from haulkit.llm.storage import keep, read_table
from haulkit.llm.toxicity import labelled_sample, learn_lexicon, score_toxicity


def _same_document(docs: DataFrame, other: DataFrame) -> Column:
    """Rows of the same id and text; ``other`` names them by doc_id and text_key."""
    return docs["doc_id"].eqNullSafe(other["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(other["text_key"])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels does not find toxic."""
    lexicon = learn_lexicon(labelled_sample(docs, read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, lexicon).filter("toxic = 0").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that much of their source repeats."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class; of texts without words, each id keeps its own."""
    classes = near_duplicate_classes(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    kept = (classes.filter("component is not null").groupBy("component").agg(first).select("first.doc_id", "first.text_key")
            .unionByName(classes.filter("component is null").select("doc_id", "text_key").distinct()))
    rows = docs.join(kept, _same_document(docs, kept), "left_semi")
    return rows.withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that leak no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", "text_key").distinct()
    return docs.join(leaks, _same_document(docs, leaks), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
