"""Languages of texts, as a mixture.

A text may hold several languages. Each of its words has a likelihood under every known
language, from the language's frequencies of three-byte runs. Expectation-maximisation
finds the proportions of languages that explain all words best. A language is only
admitted to the mixture if it raises the log-likelihood by more than a penalty that
grows with the logarithm of the number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import keep_texts, per_text
from meridian.llm.shingles import LOWER, SPACE
from meridian.llm.toxicity import hash_of_id
from meridian.session import table_path

TABLE = 1 << 15
UNKNOWN = "und"
#: Letters, and signs such as ² or ½, which are none.
LETTER_LIKE = re.compile(r"[^\W\d_]")
ROUNDS = 12
#: Runs overlap, so each tells about a third of what it would on its own.
OVERLAP = 1 / 3
#: Where a word starts to count as known, between even frequencies (0) and typical text of the language (1).
KNOWN = 0.3


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script."""
    return any(found.group().isalpha() for found in LETTER_LIKE.finditer(text))


def runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Table places of all three-byte runs in words, and where each word's runs start."""
    data = np.frombuffer(b" " + text.encode() + b" ", np.uint8)
    space = SPACE[data]
    data = np.where(space, np.uint8(32), LOWER[data]).astype(np.uint32)
    inside = np.flatnonzero(~space[1:-1])
    codes = (data[inside] << 16 | data[inside + 1] << 8 | data[inside + 2]) * np.uint32(2654435761)
    return (codes >> np.uint32(17)).astype(np.int64), np.flatnonzero(np.diff(inside, prepend=-2) > 1)


@dataclass(frozen=True)
class LanguageModel:
    """Log-frequencies of runs for each language."""

    names: list[str]
    logs: np.ndarray

    def proportions(self, text: str | None) -> dict[str, float]:
        """Share of each language that a text holds; empty for a text without letters."""
        if not text or not self.names or not has_letter(text):
            return {}
        places, starts = runs(text)
        words = np.add.reduceat(self.logs[places], starts, axis=0) * OVERLAP
        chosen, shares = _admitted(words)
        return {self.names[language]: float(share) for language, share in zip(chosen, shares)}

    @cached_property
    def limits(self) -> np.ndarray:
        """For each language, the mean log-likelihood of its runs that a known word exceeds.

        The background is a model in which all runs are equally frequent. A language
        learned from little text is close to it, and so is its limit.
        """
        background = -np.log(len(self.logs))
        return background + KNOWN * ((np.exp(self.logs) * self.logs).sum(axis=0) - background)

    def knows(self, text: str | None) -> bool:
        """Whether known languages, be it one or several, hold at least half of a text's mixture.

        The mixture may also hold an unknown language, which explains a word as well as a
        known one does at its limit. Without any known language, every text with a letter fits.
        """
        if not text or not has_letter(text):
            return False
        if not self.names:
            return True
        places, starts = runs(text)
        words = np.add.reduceat(self.logs[places] - self.limits, starts, axis=0) * OVERLAP
        chosen, shares = _admitted(np.column_stack([words, np.zeros(len(words))]))
        return bool(shares[chosen < len(self.names)].sum() >= 0.5)


def _admitted(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns admitted to the mixture, and their proportions, from each word's log-likelihoods."""
    likely = np.exp(words - words.max(axis=1, keepdims=True))
    order = np.argsort(-_mixture(likely)[0], kind="stable")
    chosen, shares, best = order[:1], np.ones(1), np.log(likely[:, order[0]] + 1e-300).sum()
    for size in range(2, len(order) + 1):
        found, value = _mixture(likely[:, order[:size]])
        if value - best <= np.log(len(likely)) * 1.5:
            break
        chosen, shares, best = order[:size], found, value
    return chosen, shares


def _mixture(likely: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the columns that explain the rows best, and their log-likelihood."""
    shares = np.full(likely.shape[1], 1 / likely.shape[1])
    for _ in range(ROUNDS):
        parts = likely * shares
        shares = (parts / (parts.sum(axis=1, keepdims=True) + 1e-300)).mean(axis=0)
    return shares, float(np.log(likely @ shares + 1e-300).sum())


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Count runs over the whole texts of all rows with a ``lang``; rows without one are skipped."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*batch.columns):
                table = counts.setdefault(lang.as_py(), np.zeros(TABLE, np.int64))
                table += np.bincount(runs(text.as_py())[0], minlength=TABLE)
        for lang, table in counts.items():
            place = np.flatnonzero(table)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(place), pa.string()), "place": place, "n": table[place]})

    rows = documents.where("text is not null and lang is not null").select("text", "lang")
    table = rows.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    langs = table["lang"].to_pylist()
    names = sorted(set(langs))
    counts = np.zeros((TABLE, len(names)))
    counts[np.asarray(table["place"], dtype=np.int64), [names.index(lang) for lang in langs]] = np.asarray(table["n"])
    return LanguageModel(names, np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)) if names else counts)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred (the language with the largest share, or ``und``) and its share as score."""

    def best(doc_id, text):
        found = model.proportions(text)
        yield (doc_id, *max(found.items(), key=lambda item: item[1], default=(UNKNOWN, 0.0)))

    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
    return per_text(documents, best, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of them.

    One row per document: doc_id, held_out (not learned from), lang_pred, score.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = hash_of_id() % 4 == 2
    found = identify_languages(documents, learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def texts_in_known_languages(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text is in known languages, learned from the rows' own ``lang``.

    Null texts and texts without letters go. If no row has a ``lang``, all others stay.
    """
    return keep_texts(documents, learn_languages(documents).knows)
