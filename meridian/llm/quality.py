"""Quality rules for texts, tried in the order that rejects the most for the least work.

Every rule is a condition on a document that fails. A document needs only one failure
to be dropped, so later rules are not evaluated for it. :func:`order_rules` measures,
on a sample, how long each rule takes and how much it rejects, and puts those with the
most rejections per second first. The order changes the work, never the verdict.

All measures are column expressions over the whole text and run inside Spark's JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import table_path

WHITE_SPACE = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
SAMPLE_ROWS = 2000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where a lambda inside refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _without(text: Column, characters: str, instead: str = "") -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(instead))
    return text


def spaced(text: Column) -> Column:
    """The text with every white space character as a space."""
    return _without(text, WHITE_SPACE, " ")


def words(plain: Column) -> Column:
    """Hashes of the runs of characters between spaces, in order. ``plain``: see :func:`spaced`."""
    return F.transform(F.array_remove(F.split(plain, " "), ""), lambda word: F.xxhash64(word))


def symbol_count(text: Column) -> Column:
    return F.length(text) - F.length(_without(text, SYMBOLS))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" " + WHITE_SPACE))) > 0)
    return bound(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(found: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words which occurs twice or more in the text.

    Runs are compared by 64-bit hashes, which grow from those of runs half as long.
    Sorting them by hash brings equal ones together; their starts, sorted again, tell how
    many words each adds to the ones before it.
    """

    def doubled(hashes: Column, length: int) -> Column:
        """Hashes of runs of ``2 * length`` from those of ``length``; the last ones lack a second half."""

        def joined(half: Column) -> Column:
            return F.zip_with(half, F.slice(half, length + 1, F.size(half)), lambda a, b: F.xxhash64(a, b))

        return bound(hashes, joined)

    def runs(found: Column) -> Column:
        hashes, length = found, 1
        while length < WINDOW:
            hashes, length = doubled(hashes, length), 2 * length
        return F.slice(hashes, 1, F.size(found) - WINDOW + 1)

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(
            F.sort_array(bound(placed, repeated_starts)),
            F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
            lambda total, at: F.struct(
                (total["words"] + F.least(F.lit(WINDOW), at - total["last"])).alias("words"), at.alias("last")
            ),
            lambda total: total["words"],
        )

    def repeated_starts(rows: Column) -> Column:
        def equal(row: Column, k: Column) -> Column:
            return F.coalesce(row["h"] == F.get(rows, k)["h"], F.lit(False))

        marked = F.transform(rows, lambda row, k: F.when(equal(row, k + 1) | equal(row, k - 1), row["i"]))
        return F.array_compact(marked)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return bound(found, lambda found: F.when(F.size(found) > WINDOW, bound(runs(found), count)).otherwise(0))


def stuttered_words(found: Column) -> Column:
    """Words equal to the word before them."""
    return F.size(F.filter(found, lambda word, i: F.coalesce(word == F.get(found, i - 1), F.lit(False))))


@dataclass(frozen=True)
class Measures:
    """What the rules look at: expressions over a text, or columns that hold their values."""

    text: Column
    words: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column

    @classmethod
    def of(cls, text: Column) -> Measures:
        plain = spaced(text)
        found = words(plain)
        chars = F.length(F.replace(plain, F.lit(" "), F.lit("")))
        return cls(text, found, F.size(found), chars, symbol_count(text), duplicate_lines(text))


@dataclass(frozen=True)
class Rule:
    """A named condition that holds for documents to reject."""

    name: str
    rejects: Column


def base_rules(of: Measures) -> list[Rule]:
    """Too few words, or too many of them inside repeated passages."""
    return [
        Rule("short", of.n_words < 20),
        Rule("repeats", bound(of.words, lambda found: 100 * repeated_words(found) > 30 * F.size(found))),
    ]


def surface_rules(of: Measures) -> list[Rule]:
    """Signs of markup, lists, shouting and filler."""
    return [
        Rule("symbols", of.n_symbols * 4 > of.n_words),
        Rule("shouting", (F.length(of.text) - F.length(_without(of.text, "!"))) * 4 > of.n_words),
        Rule("same lines", of.n_dup_lines * 2 > F.size(F.split(of.text, "\n"))),
        Rule("stutter", bound(of.words, lambda found: stuttered_words(found) * 3 > F.size(found))),
        Rule("word length", (of.word_chars < 2 * of.n_words) | (of.word_chars > 20 * of.n_words)),
    ]


def order_rules(documents: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second, measured on a random sample of about ``rows`` documents.

    Only the sample is moved, to one partition, so that times compare.
    """
    share = min(1.0, rows / max(documents.count(), 1))
    sample = documents.sample(share, seed=1).repartition(1).persist()
    sample.count()

    def worth(rule: Rule) -> float:
        started = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        return rejected / (time.perf_counter() - started)

    ordered = sorted(rules, key=worth, reverse=True)
    sample.unpersist()
    return ordered


def first_failure(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a document, or null; later rules are not evaluated."""
    first, *rest = rules
    chain = F.when(first.rejects, first.name)
    for rule in rest:
        chain = chain.when(rule.rejects, rule.name)
    return chain


def whole_text(column: str = "text") -> Column:
    """The text column; a null text has no words."""
    return F.coalesce(F.col(column), F.lit(""))


def good_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that no rule rejects, unchanged. Null and empty texts are rejected."""
    measures = Measures.of(whole_text(text_column))
    rules = order_rules(documents, base_rules(measures) + surface_rules(measures))
    return documents.where(first_failure(rules).isNull())


def quality_report(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short or too repetitive) and kept. As the measures already decide
    the base rules, only the others are tried on what these leave.
    """
    order = [rule.name for rule in order_rules(documents, surface_rules(Measures.of(whole_text())))]
    # Each step is used more than once in the next, so Spark computes it once a row.
    plain = documents.select("doc_id", whole_text().alias("text"), spaced(whole_text()).alias("plain"))
    found = plain.select("doc_id", "text", "plain", words(F.col("plain")).alias("words"))
    measured = found.select(
        "doc_id",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.replace("plain", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        symbol_count(F.col("text")).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    known = Measures(*(F.col(field.name) for field in fields(Measures)))
    rules = sorted(surface_rules(known), key=lambda rule: order.index(rule.name))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        F.when(base_failed, False).otherwise(first_failure(rules).isNull()).alias("kept"),
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of all ``documents``."""
    return quality_report(spark.read.parquet(table_path(tables_dir, "documents")))
