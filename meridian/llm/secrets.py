r"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments such as ``password = ...``, access key ids and long hex
numbers. Other candidates are long runs of key characters. Over each slides a window
whose Shannon entropy is kept up to date from the counts of its characters: one enters,
one leaves. A candidate is a secret if some window is more random than its class of
characters allows, unless it has a form known to be harmless.

Everything is column expressions, which run inside Spark's JVM. Positions count code
points, ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.quality import bound, whole_text
from meridian.session import table_path


@dataclass(frozen=True)
class Form:
    """A kind of secret: its pattern, the group that holds the secret and that group's least length."""

    kind: str
    pattern: str
    group: int
    least: int
    #: What every match contains, for a quick look before the pattern is tried.
    hint: str


FORMS = (
    Form(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
        r"(?i:passw|secret|token|api_?key)",
    ),
    Form("access", r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    Form("hex", r"[0-9a-f]{32,}", 0, 32, r"[0-9a-f]{32}"),
)

#: Runs that could be keys, and the entropy (bits) a window of WINDOW characters needs, by class.
CANDIDATE = Form("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20, r"[A-Za-z0-9+/_=-]{20}")
WINDOW = 20
LIMITS = {r"^[0-9a-fA-F]+$": 3.0, r"^[A-Za-z0-9]+$": 3.6, r"": 3.7}
#: Forms that look random but aren't secret: numbers and ids with hyphens.
ALLOWED = (
    r"^[0-9+/_=-]+$",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
)
#: What lies between the signs of paths and joined words, which aren't secret either.
WORD = r"^([A-Z]?[a-z]{0,15}|[A-Z]{1,16})$"


def matches(text: Column, form: Form) -> Column:
    """Matches of a form, leftmost first: an array of start, end, kind and value.

    What ``split`` leaves between the matches gives their positions.
    """
    pattern = F.lit(form.pattern)

    def placed(found: Column, secret: Column) -> Column:
        between = F.transform(F.split(text, form.pattern, -1), F.length)
        spans = F.aggregate(
            F.arrays_zip(found.alias("value"), secret.alias("secret"), between.alias("gap")),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,secret:string>>").alias("spans")),
            lambda state, row: F.when(row["value"].isNull(), state).otherwise(
                F.struct(
                    (state["at"] + row["gap"] + F.length(row["value"])).alias("at"),
                    F.array_append(
                        state["spans"],
                        F.struct(
                            (state["at"] + row["gap"]).alias("start"),
                            (state["at"] + row["gap"] + F.length(row["value"])).alias("end"),
                            row["value"].alias("value"),
                            row["secret"].alias("secret"),
                        ),
                    ).alias("spans"),
                )
            ),
            lambda state: state["spans"],
        )
        long = F.filter(spans, lambda span: F.length(span["secret"]) >= form.least)
        return F.transform(
            long, lambda span: F.struct(span["start"], span["end"], F.lit(form.kind).alias("kind"), span["value"])
        )

    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    secret = F.regexp_extract_all(text, pattern, F.lit(form.group))
    return F.when(text.rlike(form.hint), placed(found, secret)).otherwise(none)


def highest_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits, of ``WINDOW`` neighbouring characters.

    With counts c of the characters in a window of n, it is ``log n - sum(c log c) / n``,
    so a step changes two terms of the sum.
    """
    characters = F.transform(F.split(value, ""), F.ascii)
    term = lambda count: F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def step(state: Column, i: Column, codes: Column) -> Column:
        enters, leaves = F.get(codes, i), F.get(codes, i - WINDOW)
        counts = state["counts"]
        grown = F.get(counts, enters) + 1
        added = F.transform(counts, lambda count, code: F.when(code == enters, count + 1).otherwise(count))
        shrunk = F.get(added, leaves)
        removed = F.when(leaves.isNull(), added).otherwise(
            F.transform(added, lambda count, code: F.when(code == leaves, count - 1).otherwise(count))
        )
        total = state["total"] + term(grown) - term(grown - 1)
        total = F.when(leaves.isNull(), total).otherwise(total - term(shrunk) + term(shrunk - 1))
        entropy = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        return F.struct(
            removed.alias("counts"),
            total.alias("total"),
            F.when(i >= WINDOW - 1, F.greatest(state["highest"], entropy)).otherwise(state["highest"]).alias("highest"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("highest")
    )
    return bound(
        characters,
        lambda codes: F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), start, lambda state, i: step(state, i, codes), lambda s: s["highest"]
        ),
    )


def is_random(value: Column) -> Column:
    """Whether a candidate is more random than its class of characters allows."""
    parts = F.split(F.regexp_replace(value, r"[0-9]{1,4}$", ""), "[-_/=+]")
    allowed = F.forall(parts, lambda part: part.rlike(WORD))
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    limit = F.coalesce(*(F.when(value.rlike(pattern), level) for pattern, level in LIMITS.items()))
    return ~allowed & (highest_entropy(value) >= limit)


def secret_spans(text: Column) -> Column:
    """All secrets of a text: an array of start, end, kind and value, by kind and start.

    A random string is left out if known forms cover all of it, as it is reported already.
    """
    known = F.concat(*(matches(text, form) for form in FORMS))

    def with_random(known: Column) -> Column:
        def covered(span: Column) -> Column:
            further = lambda end, k: F.when(k["start"] <= end, F.greatest(end, k["end"])).otherwise(end)
            return F.aggregate(F.array_sort(known), span["start"], further) >= span["end"]

        random = F.filter(matches(text, CANDIDATE), lambda span: ~covered(span) & is_random(span["value"]))
        return F.concat(known, random)

    return bound(known, with_random)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, by start and then by kind as listed in the forms."""
    kinds = F.array(*(F.lit(form.kind) for form in (*FORMS, CANDIDATE)))
    ordered = F.array_sort(
        F.transform(
            spans,
            lambda s: F.struct(s["start"].alias("a"), F.array_position(kinds, s["kind"]).alias("b"), s["end"].alias("c"), s["kind"].alias("d")),
        )
    )
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["d"], s["a"], s["c"])), ",")


def redacted(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with every secret replaced by ``[secret]``; null texts stay null.

    Overlapping secrets are replaced together.
    """

    def replaced(text: Column, spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
        result = F.aggregate(
            ordered,
            F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
            lambda state, span: F.struct(
                F.when(span["start"] < state["at"], state["text"])
                .otherwise(F.concat(state["text"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("[secret]")))
                .alias("text"),
                F.greatest(state["at"], span["end"]).alias("at"),
            ),
            lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))),
        )
        return F.when(F.size(spans) > 0, result).otherwise(text)

    text = F.col(text_column)
    safe = F.when(text.isNotNull(), bound(secret_spans(text), lambda spans: replaced(text, spans)))
    return documents.withColumn(text_column, safe)


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all ``documents``.

    One row per document: doc_id, the number of each known form (n_assign, n_access,
    n_hex), base_sha256 (of their listing) and spans (all secrets, listed as kind:start:end).
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = documents.select("doc_id", secret_spans(whole_text()).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, f.kind))).cast("long").alias(f"n_{f.kind}") for f in FORMS]
    known = F.filter("found", lambda s: s["kind"] != CANDIDATE.kind)
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
