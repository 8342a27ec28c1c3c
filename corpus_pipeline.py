"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Its result is written as
Parquet and read again, so a stage that fails can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.llm.byte_bpe import tokenizer_json
from meridian.llm.languages import texts_in_known_languages
from meridian.llm.near_texts import one_of_each
from meridian.llm.packing import document_pieces, pack
from meridian.llm.quality import good_documents
from meridian.llm.secrets import redacted
from meridian.session import fresh_dir, table_path


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is written in a known language."""
    return texts_in_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return good_documents(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return one_of_each(spark, docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts blanked out."""
    return redacted(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    return pack(spark, document_pieces(docs, tokenizer_json("byte_bpe_50k.json")))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near-duplicates", distinct_texts),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    work = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}-{name}")
        docs = spark.read.parquet(f"{work}/{number}-{name}")
    return docs
