"""Running plain Python and numpy code over a table of texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

ROWS_OUT = 4096


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Gather row tuples into record batches of a bounded number of rows."""
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == ROWS_OUT:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def per_text(
    documents: DataFrame,
    rows: Callable[[int | None, str | None], Iterable[tuple]],
    schema: pa.Schema,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply ``rows(id, text)`` to every document; it yields tuples that fit ``schema``.

    Texts are decoded one at a time, and only the two named columns are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches(
            (
                row
                for batch in batches
                for key, text in zip(*batch.columns)
                for row in rows(key.as_py(), text.as_py())
            ),
            schema,
        )

    return documents.select(id_column, text_column).mapInArrow(run, from_arrow_schema(schema))


def keep_texts(documents: DataFrame, keep: Callable[[str | None], bool], text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` for which ``keep(text)`` holds, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(text.as_py()) for text in batch.column(text_column)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
