"""Text quality learned from overlapping rules of thumb, without labels.

Each rule votes good, bad or nothing on a text.  Expectation maximisation over
the counts of all vote patterns estimates how reliable every rule is, and with
that the probability that a text is good.  These probabilities train a linear
scorer on hashed words and word shapes, which also judges what no rule sees.

Defined results: null texts count as empty, and texts without words score 0;
repeated rows are scored row by row; an empty table gives no rows; further
columns are kept.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.storage import keep, read_table

#: Common short words of English, German, French and Spanish, which running text cannot avoid.
FUNCTION_WORDS = ("the of and to in is that it for on with as der die und von den das ist mit zu ein "
                  "le la les de des et un une que dans el los las y en por se").split()
#: Texts that the scorer is trained on, about; more are thinned evenly by their content.
SAMPLE = 20_000
FEATURES = 1 << 16


RULES = ("symbols", "capitals", "word_length", "function_words", "sentences", "repeated_words", "repeated_lines",
         "length")


def votes(docs: DataFrame) -> DataFrame:
    """``text_key`` (``xxhash64(text)``) and each rule's vote: 1 for good, 0 for bad, -1 for no opinion."""
    text = F.col("text")
    split = docs.select(F.xxhash64("text").alias("text_key"), F.trim(F.coalesce(text, F.lit(""))).alias("text")).select(
        "*", F.array_remove(F.split(text, r"\s+"), "").alias("words"), F.array_remove(F.split(text, "\n"), "").alias("lines"))

    def left(pattern: str) -> Column:
        """Characters outside ``pattern``."""
        return F.length(F.regexp_replace(text, pattern, ""))

    measured = split.select(
        "text_key", F.size("words").alias("words"), F.greatest(F.size("words"), F.lit(1)).alias("n"),
        F.greatest(F.length("text"), F.lit(1)).alias("length"), F.size("lines").alias("lines"),
        left(r"[\p{L}\p{N}\s.,;:!?'()-]+").alias("symbols"), left(r"[^\p{Lu}]+").alias("capitals"),
        left("[^.!?]+").alias("ends"), F.size(F.array_distinct("lines")).alias("own_lines"),
        F.size(F.array_distinct("words")).alias("own_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(FUNCTION_WORDS))).alias("function_words"))
    rules = {  # bad, good
        "symbols": ("symbols > 0.05 * length", "symbols < 0.01 * length"),
        "capitals": ("capitals > 0.25 * length", "capitals < 0.08 * length"),
        "word_length": ("length > 14 * n", "length < 9 * n"),
        "function_words": ("function_words < 0.04 * n", "function_words > 0.12 * n"),
        "sentences": ("ends < 0.01 * n or ends > 0.6 * n", "ends > 0.03 * n and ends < 0.3 * n"),
        "repeated_words": ("words > 30 and own_words < 0.3 * n", "own_words > 0.5 * n"),
        "repeated_lines": ("lines > 3 and own_lines < 0.7 * lines", "false"),
        "length": ("words < 5", "words > 40"),
    }
    return measured.select("text_key", *[F.when(F.expr(bad), 0).when(F.expr(good), 1).otherwise(-1).cast("byte").alias(name)
                                         for name, (bad, good) in rules.items()])


def good_probability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each vote pattern, and each rule's share of right votes on good and bad texts."""
    cast = patterns >= 0
    ups = (patterns == 1).sum(1)
    good = (ups + 0.5) / (cast.sum(1) + 1)  # starts from the majority
    for _ in range(rounds):
        weight = np.stack([good, 1 - good]) * counts
        right = np.stack([(weight[0][:, None] * (patterns == 1)).sum(0), (weight[1][:, None] * (patterns == 0)).sum(0)])
        right = (right + 1.6) / ((weight[:, :, None] * cast).sum(1) + 2)  # rules are expected to be right mostly
        share = (weight[0].sum() + 1) / (counts.sum() + 2)
        logs = np.log(share / (1 - share)) + np.where(
            patterns == 1, np.log(right[0] / (1 - right[1])),
            np.where(patterns == 0, np.log((1 - right[0]) / right[1]), 0)).sum(1)
        new = 1 / (1 + np.exp(-np.clip(logs, -30, 30)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good, right


def _features(docs: DataFrame) -> DataFrame:
    """Adds ``_features``: hashed words, and their shapes written in control characters."""
    text = F.coalesce("text", F.lit(""))
    shape = reduce(lambda t, step: F.regexp_replace(t, *step),
                   ((r"\p{Ll}+", "\x01"), (r"\p{Lu}+", "\x02"), (r"\p{N}+", "\x03")), text)
    tokens = F.array_remove(F.concat(F.split(text, r"\s+"), F.split(shape, r"\s+")), "")
    hashed = HashingTF(numFeatures=FEATURES, inputCol="_tokens", outputCol="_counts").transform(
        docs.withColumn("_tokens", tokens))
    return Normalizer(inputCol="_counts", outputCol="_features").transform(hashed).drop("_tokens", "_counts")


def score_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``quality``, from 0 to 1."""
    names = list(RULES)
    voted = keep(votes(docs), "quality-votes")
    patterns = voted.groupBy(*names).count().collect()  # at most three to the power of the number of rules
    if not patterns:
        return docs.withColumn("quality", F.lit(0.0))
    good, _ = good_probability(np.array([[r[n] for n in names] for r in patterns]), np.array([r["count"] for r in patterns]))
    table = docs.sparkSession.createDataFrame(
        [(*[r[n] for n in names], float(p)) for r, p in zip(patterns, good, strict=True)],
        ", ".join(f"{n} byte" for n in names) + ", good double")
    part = max(1, sum(r["count"] for r in patterns) // sample)
    chosen = voted.filter(F.pmod("text_key", F.lit(part)) == 0).join(F.broadcast(table), names).groupBy("text_key").agg(
        F.first("good").alias("good"))
    texts = (docs.select("text", F.xxhash64("text").alias("text_key")).filter(F.pmod("text_key", F.lit(part)) == 0)
             .groupBy("text_key").agg(F.first("text").alias("text")))
    both = keep(_features(texts.join(chosen, "text_key").select("text", "good")).drop("text"), "quality-sample").select(
        "_features", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
                                       F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("x"),
    ).select("_features", "x.*")
    scorer = LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight", regParam=1e-4, maxIter=30,
                                rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction")
    model = scorer.fit(both)
    scored = model.transform(_features(docs)).withColumn("quality", F.when(
        F.col("text").rlike(r"\S"), vector_to_array("_probability")[1]).otherwise(0.0))
    return scored.select(*[c for c in docs.columns if c != "quality"], "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, and whether it is worth keeping."""
    scored = score_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))
