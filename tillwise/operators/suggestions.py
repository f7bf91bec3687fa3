"""Suggest a product type for unmatched till names, learned from the catalogue.

A multinomial naive Bayes over name words with add-one smoothing, computed
with joins and aggregates: word counts per type come from the catalogue, and
each unmatched name is scored only against the types that share at least one
of its words (an equi-join on the word), so nothing is paired with everything.
A name sharing no word with any catalogue entry gets the most common type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


WORD_SPLIT = r"[^\p{L}\p{N}]+"


def name_words(df: DataFrame, name_col: str) -> DataFrame:
    """One row per word occurrence of the (lower-cased) name."""
    words = F.explode(F.split(F.lower(F.col(name_col)), WORD_SPLIT)).alias("word")
    return df.select(F.col(name_col), words).where(F.col("word") != "")


def suggest_types(names: DataFrame, labelled: DataFrame, name_col: str = "product",
                  label_col: str = "product_type") -> DataFrame:
    """For each distinct name of ``names``, the most likely ``label_col`` from ``labelled``."""
    train = labelled.where(F.col(name_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(name_col).alias("train_name"), F.col(label_col).alias("label"))
    train_words = name_words(train, "train_name").join(train, "train_name")
    word_label = train_words.groupBy("word", "label").agg(F.count("*").alias("c"))
    vocab = train_words.select("word").distinct().count()
    docs = train.count()
    label_stats = (train.groupBy("label").agg(F.count("*").alias("docs"))
                   .join(train_words.groupBy("label").agg(F.count("*").alias("words")),
                         "label", "left")
                   .select("label", F.log(F.col("docs") / F.lit(float(docs))).alias("log_prior"),
                           F.log(F.coalesce("words", F.lit(0)) + F.lit(float(vocab)))
                           .alias("log_norm")))

    targets = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    words = name_words(targets, name_col)
    n_words = words.groupBy(name_col).agg(F.count("*").alias("n_words"))
    matched = (words.join(word_label, "word")
               .groupBy(name_col, "label")
               .agg(F.sum(F.log(F.col("c") + 1)).alias("evidence"),
                    F.count("*").alias("shared_words")))
    scored = (matched.join(label_stats, "label").join(n_words, name_col)
              .withColumn("score", F.col("log_prior") + F.col("evidence")
                          - F.col("n_words") * F.col("log_norm")))
    w = Window.partitionBy(name_col)
    scored = scored.withColumn("p", F.exp(F.col("score") - F.max("score").over(w)))
    scored = scored.withColumn("confidence", F.col("p") / F.sum("p").over(w))
    best = scored.groupBy(name_col).agg(
        F.max(F.struct("score", "confidence", "label", "shared_words")).alias("b"))
    top = label_stats.orderBy(F.col("log_prior").desc(), "label").first()
    fallback_label = F.lit(top["label"] if top else None).cast("string")
    fallback_conf = F.exp(F.lit(top["log_prior"])) if top else F.lit(None).cast("double")
    out = targets.join(best, name_col, "left")
    return out.select(
        name_col,
        F.coalesce(F.col("b.label"), fallback_label).alias("suggested_type"),
        F.coalesce(F.col("b.confidence"), fallback_conf).alias("confidence"),
        F.coalesce(F.col("b.shared_words"), F.lit(0)).cast("bigint").alias("shared_words"))
