"""Site-relative removal of boilerplate lines.

A line is boilerplate on a host when the share of the host's pages that hold it
exceeds a ratio.  Pages with the same whole text count once, so that copies of
a page do not make its content look like boilerplate.  A boilerplate line stays
in the first document that holds it (the one of the smallest id, or of the smallest
text hash if none has an id) and goes from all others, so no content is lost from the
collection.

Defined results: a null text stays null and an empty one empty; null hosts form
a host of their own; blank lines are never dropped; repeated rows are treated
alike; an empty table gives an empty result; further columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.storage import keep, read_table

#: Share of a host's pages above which a line is boilerplate.  Passages that authors copy from each other
#: stay below it, menus and notices do not.
MAX_RATIO = 0.005
#: A line on fewer pages of a host is never boilerplate there; this matters on hosts of fewer than 600 pages.
MIN_PAGES = 3


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, host: str, max_ratio: float, min_pages: int) -> DataFrame:
    """(host, line, first_doc, first_text) of each boilerplate line, by the line's hash.

    ``docs`` holds host, doc_id, text_hash and the distinct line hashes of each
    document.
    """
    pages = (docs.groupBy(host, "text_hash").agg(F.min("doc_id").alias("doc_id"))
             .groupBy(host).agg(F.count("*").alias("host_pages")))
    lines = docs.select(host, "text_hash", "doc_id", F.explode("lines").alias("line"))
    by_host = (lines.groupBy(host, "line", "text_hash").agg(F.min("doc_id").alias("doc_id"))
               .groupBy(host, "line").agg(F.count("*").alias("pages"), F.min("doc_id").alias("first_doc"),
                                           F.min("text_hash").alias("first_text"))
               .filter(F.col("pages") >= min_pages))
    frequent = (by_host.alias("l").join(pages.alias("p"), F.col(f"l.{host}").eqNullSafe(F.col(f"p.{host}")))
                .filter(F.col("pages") > max_ratio * F.col("host_pages"))
                .select(F.col(f"l.{host}").alias(host), "line", "first_doc", "first_text"))
    first = frequent.groupBy("line").agg(F.min("first_doc").alias("first_doc"), F.min("first_text").alias("first_text"))
    return frequent.select(host, "line").join(first, "line")


def drop_boilerplate(docs: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``lines_dropped``.

    Needs ``doc_id``, ``text`` and the ``host`` column.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    hashed = keep(docs.select(
        F.col(host).alias("host"), F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.array_distinct(F.transform(lines, _line_hash)).alias("lines")), "document-lines")
    common = boilerplate_lines(hashed, "host", max_ratio, min_pages)
    stays = F.when(F.col("c.first_doc").isNull(), F.col("h.text_hash") == F.col("c.first_text")).otherwise(
        F.col("h.doc_id").eqNullSafe(F.col("c.first_doc")))
    held = hashed.select("host", "doc_id", "text_hash", F.explode("lines").alias("line")).alias("h")
    drops = (held.join(common.alias("c"), (F.col("h.line") == F.col("c.line"))
                       & F.col("h.host").eqNullSafe(F.col("c.host")))
             .filter(~stays)
             .groupBy(F.col("h.doc_id").alias("_doc"), F.col("h.text_hash").alias("_text"),
                      F.col("h.host").alias("_host"))
             .agg(F.collect_set("h.line").alias("_drop")))  # at most the lines of one document
    joined = docs.join(drops, F.col("doc_id").cast("long").eqNullSafe(F.col("_doc"))
                       & (F.xxhash64("text") == F.col("_text")) & F.col(host).eqNullSafe(F.col("_host")), "left")
    all_lines = F.split("text", "\n")
    kept = F.filter(all_lines, lambda x: ~F.array_contains("_drop", _line_hash(x)) | (F.trim(x) == ""))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("_drop").isNull(), 0).otherwise(F.size(all_lines) - F.size(kept))
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "lines_dropped"],
                         dropped.cast("int").alias("lines_dropped"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))
