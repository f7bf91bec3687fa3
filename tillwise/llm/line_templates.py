"""Boilerplate lines found with a template tree, in DataFrame operations only.

A line descends a tree of fixed depth: by its number of tokens, then by its
leading tokens.  Tokens with a digit count as variable fields.  Lines in one
leaf share a template when at least one half of their remaining tokens agrees,
so a name or a date in the other half does not set them apart.  A name may also
stand among the leading tokens if all others agree.  Shorter lines may differ
in any one token.

Only words make a template: where few words agree, as in tables of numbers, and
in program code, lines must be equal.  A line may fit several templates; it
takes the one that most texts have.  Of each template's lines, those of one
text stay.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import documents, stored

LEADING_TOKENS = 3
#: Lines that differ must agree in so many words; shorter lines must be equal, and in more texts.
MIN_TOKENS = 5
#: Lines of fewer tokens must agree in all tokens but one, not in one half.
HALVED_FROM = 12
#: Different texts that a template must occur in to be dropped.
MIN_TEXTS = 2
#: The same for templates without one of the leading tokens, and for lines under ``HALVED_FROM`` that differ: these also meet by chance.
MIN_TEXTS_DIFFERING = 3
#: The same for lines of fewer than ``MIN_TOKENS`` words, which different authors often write alike.
MIN_TEXTS_SHORT = 5

_VARIABLE = "<*>"
_CODE_SIGNS = ("=", "_", "{", "}", "[")
_TEMPLATES = "array<struct<template:bigint,needed:int>>"


def _is_code(line: Column) -> Column:
    """Whether a line holds an assignment, a bracket, a name with an underscore or a call."""
    call = line.contains("(") & line.rlike(r"\w\(")
    return reduce(or_, (line.contains(sign) for sign in _CODE_SIGNS), call)


def _template(key: Column, needed: int) -> Column:
    return F.struct(key.alias("template"), F.lit(needed).alias("needed"))


def _templates(line: Column) -> Column:
    """Array of (template, needed): the hashes a line may belong to, and in how many texts each must occur.

    Empty for short lines without a letter: blank lines, brackets, rules and
    single figures are layout or data, and mean nothing without their text.
    """
    tokens_of = lambda text: F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\s0-9]*+[0-9]\S*+", _VARIABLE)).otherwise(line)

    def bound(value: Column, function) -> Column:
        """A one-element transform computes the value once for all uses."""
        return F.transform(F.array(value), function)[0]

    def equal(t: Column, needed: int) -> Column:
        return _template(F.xxhash64(F.size(t), t), needed)

    def differing_in_one(t: Column) -> Column:
        n = F.size(t)
        each = F.transform(t, lambda token, i: F.xxhash64(token, i))
        return bound(each, lambda each: bound(
            F.aggregate(each, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)), lambda whole: F.transform(
                each, lambda one, i: _template(F.xxhash64(n, i, whole.bitwiseXOR(one)), MIN_TEXTS_DIFFERING))))

    def halves(t: Column) -> Column:
        n = F.size(t)
        half = F.ceil((n - LEADING_TOKENS) / 2).cast("int")
        parts = F.array(F.slice(t, 1, LEADING_TOKENS), F.slice(t, LEADING_TOKENS + 1, half),
                        F.slice(t, half + LEADING_TOKENS + 1, n))
        part = lambda p: F.struct(F.xxhash64(p).alias("key"), F.size(F.array_remove(p, _VARIABLE)).alias("words"))

        def without(parts: Column, left_out: int, needed: int) -> Column:
            a, b = (parts[i] for i in range(3) if i != left_out)
            return F.when(a["words"] + b["words"] >= MIN_TOKENS,
                          _template(F.xxhash64(n, F.lit(3 - left_out), a["key"], b["key"]), needed))

        return bound(F.transform(parts, part), lambda p: F.array_compact(F.array(
            without(p, 2, MIN_TEXTS), without(p, 1, MIN_TEXTS), without(p, 0, MIN_TEXTS_DIFFERING))))

    def few_words(t: Column) -> Column:
        lettered = F.array_join(t, " ").rlike(r"\p{L}")
        # 'Page 7' is a template, a row of figures with a name is not.
        agreeing = F.when(2 * F.size(F.array_remove(t, _VARIABLE)) >= F.size(t), t).otherwise(tokens_of(line))
        return F.when(lettered, F.array(equal(agreeing, MIN_TEXTS_SHORT))).otherwise(F.array().cast(_TEMPLATES))

    def leaves(t: Column) -> Column:
        words = F.size(F.array_remove(t, _VARIABLE))
        return (F.when(F.size(t) >= HALVED_FROM, F.when(_is_code(line), F.array(equal(tokens_of(line), MIN_TEXTS)))
                       .otherwise(bound(halves(t), lambda h: F.when(F.size(h) > 0, h).otherwise(few_words(t)))))
                .when(words < MIN_TOKENS, few_words(t))
                .when(_is_code(line), F.array(equal(tokens_of(line), MIN_TEXTS)))
                .otherwise(F.concat(F.array(equal(t, MIN_TEXTS)), differing_in_one(t))))

    return bound(tokens_of(masked), leaves)


def recurring_lines(docs: DataFrame) -> DataFrame:
    """(text_key, dropped): line numbers of each distinct text whose template recurs.

    A template recurs when it occurs in as many different texts as it needs;
    exact copies of a text count once.  Each line joins one recurring template,
    that of the most texts.  The text of the smallest ``doc_id`` among a
    template's own lines keeps them, so every dropped line has a line of its
    template that stays.
    """
    lines = docs.where("text IS NOT NULL").select(
        "doc_id", F.unhex(F.md5("text")).alias("text_key"),
        F.posexplode(F.split("text", "\n")).alias("line", "content"))
    keyed = stored(lines.select("doc_id", "text_key", "line", F.inline(_templates(F.col("content")))),
                   "line-templates")
    # Stored, so that the joins below have plain shuffles on both sides and Spark can split a hot template.
    recurring = stored(keyed.select("template", "needed", "text_key").distinct()
                       .groupBy("template", "needed").agg(F.count("*").alias("texts"))
                       .where(F.col("texts") >= F.col("needed")).select("template", "texts"), "recurring-templates")
    chosen = stored(keyed.join(recurring, "template").groupBy("text_key", "line").agg(
        F.max(F.struct("texts", "template"))["template"].alias("template"), F.min("doc_id").alias("doc_id")),
        "chosen-templates")
    kept = stored(chosen.groupBy("template").agg(F.min(F.struct("doc_id", "text_key"))["text_key"].alias("kept_in")),
                  "kept-templates")
    return (chosen.join(kept, "template").where("text_key <> kept_in")
            .groupBy("text_key").agg(F.collect_list("line").alias("dropped")))


def without_recurring_lines(docs: DataFrame, counts: bool = False) -> DataFrame:
    """The documents with recurring lines cut out of ``text``; other columns stay as they are.

    With ``counts`` the columns ``n_lines`` and ``n_dropped`` follow.  Null
    texts stay null and empty ones empty.  A text whose lines all recur becomes
    empty; its row stays.
    """
    key, dropped = "recurring_lines_of", "recurring_line_numbers"
    while {key, dropped} & set(docs.columns):
        key, dropped = key + "_", dropped + "_"
    # Stored for the same reason: many copies of one text share its key.
    found = stored(recurring_lines(docs).select(F.col("text_key").alias(key), F.col("dropped").alias(dropped)),
                   "recurring-lines")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(F.col(dropped), i)), "\n")
    joined = docs.withColumn(key, F.unhex(F.md5("text"))).join(found, key, "left")
    text = F.when(F.col(dropped).isNull(), F.col("text")).otherwise(kept)
    more = [F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size(dropped), F.lit(0)).alias("n_dropped")] if counts else []
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns), *more)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring lines, and how many were cut."""
    return without_recurring_lines(documents(spark, folder).select("doc_id", "text"), counts=True)
