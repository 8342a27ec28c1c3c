"""Best-fit packing of token sequences, in bulk-synchronous rounds.

Training wants sequences of one fixed length, filled with whole documents. The pieces of
all documents are sorted by length in ranges, which gives each its rank among the pieces
of equal length. Then there is a round for each length, from the longest on: all its
pieces sweep over the gaps of the open sequences at once, each taking its successor, the
smallest gap that holds it, and ranks decide who gets which when many compete. What finds
no gap opens new sequences. The gaps are updated, and the next length follows. That packs
as tightly as placing the pieces one by one, longest first.

A round only needs to know how many pieces and gaps of each size there are. Sequences with
the same history have consecutive numbers, so they are kept as runs, a few thousand at
most for any number of pieces, and the rounds take no time on the cluster. Their decisions
say for each range of ranks which sequences it fills; the tasks that hold the pieces look
them up there, so equal lengths never gather in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meridian.llm.batches import per_text
from meridian.llm.byte_bpe import text_encoder, tokenizer_json
from meridian.session import fresh_dir, table_path

CAPACITY = 2048
END_ID = 0
SALTS = 256

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32())]
    + [(name, pa.int64()) for name in ("start", "length", "ids_crc32")]
)


def cut_document(ids: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but for the first."""
    first = (len(ids) - 1) % capacity + 1
    starts = [0, *range(first, len(ids), capacity)]
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], len(ids)])]


def document_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenized pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is the ids of its whole text and an end id; a null text counts as
    empty, so every row has at least one piece. Columns besides ``doc_id`` and
    ``text`` are not read.
    """

    def rows(doc_id, text):
        ids = np.append(text_encoder(definition).encode(text or ""), np.uint32(END_ID)).astype("<u4")
        for piece, (start, length) in enumerate(cut_document(ids, capacity)):
            yield doc_id, piece, start, length, zlib.crc32(ids[start : start + length].tobytes())

    return per_text(documents, rows, PIECES)


#: For a range of places in the order of all pieces: first place, length, pieces in each
#: sequence, first sequence, and the gap that these had before.
Decision = tuple[int, int, int, int, int]


def best_fit(lengths: dict[int, int], capacity: int) -> list[Decision]:
    """Pack pieces, counted by length: the decisions of all rounds, in order of places."""
    runs: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, sequences)
    decisions, place, unused = [], 0, 0
    for length in sorted(lengths, reverse=True):
        left, moved = lengths[length], []

        def fill(gap: int, first: int, sequences: int) -> None:
            """Put pieces into a run: as many as fit into each sequence, the rest into one more."""
            nonlocal place, left
            each = gap // length
            full = min(sequences, left // each)
            rest = left - full * each if full < sequences else 0
            for start, count, pieces in ((first, full, each), (first + full, min(rest, 1), rest)):
                if count:
                    decisions.append((place, length, pieces, start, gap))
                    moved.append((gap - pieces * length, start, count))
                    place += count * pieces
                    left -= count * pieces
            if untouched := sequences - full - min(rest, 1):
                moved.append((gap, first + full + min(rest, 1), untouched))

        for gap in sorted(gap for gap in runs if gap >= length):
            while left and runs[gap]:
                fill(gap, *runs[gap].pop())
            if not left:
                break
        if left:
            needed = -(-left // (capacity // length))
            fill(capacity, unused, needed)
            unused += needed
        for gap, first, sequences in moved:
            if gap:
                runs.setdefault(gap, []).append((first, sequences))
        runs = {gap: found for gap, found in runs.items() if found}
    return decisions


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank`` from 0 among pieces of equal length.

    Equal lengths are spread over ``SALTS`` groups that are ranked apart and then
    put one after the other, so a common length is not sorted in one task. Sorting
    by all columns makes a repeated task agree with its first run.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    salted = salted.repartitionByRange("length", "salt")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        pieces.groupBy("length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).alias("salt"))
        .count()
        .select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    inside = F.row_number().over(Window.partitionBy("length", "salt").orderBy(*pieces.columns))
    ranked = salted.withColumn("inside", inside - 1)
    return ranked.join(firsts, ["length", "salt"]).withColumn("rank", F.col("first") + F.col("inside")).drop(
        "salt", "inside", "first"
    )


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Put every piece into a sequence of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and may
    have more columns. Returns them with ``sequence_id`` and ``offset``, the piece's
    place in its sequence; sequences have no gaps between pieces. Rows may repeat:
    each is packed. No rows give an empty result.
    """
    work = fresh_dir(spark, "packing")
    pieces.write.parquet(f"{work}/pieces")
    pieces = spark.read.schema(pieces.schema).parquet(f"{work}/pieces")
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    result = StructType([*pieces.schema, *(StructField(name, LongType()) for name in ("sequence_id", "offset"))])
    if not lengths:
        return spark.createDataFrame([], result)
    decisions = np.array(best_fit(lengths, capacity), np.int64)
    firsts, place = np.zeros(capacity + 1, np.int64), 0
    for length in sorted(lengths, reverse=True):
        firsts[length], place = place, place + lengths[length]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("length", "rank"))
            places = firsts[length] + rank
            first, _, each, sequence, gap = decisions[np.searchsorted(decisions[:, 0], places, side="right") - 1].T
            nth, slot = np.divmod(places - first, each)
            columns = [*batch.columns[:-1], pa.array(sequence + nth), pa.array(capacity - gap + slot * length)]
            yield pa.RecordBatch.from_arrays(columns, names=result.names)

    return _ranked(pieces).select(*pieces.columns, "rank").mapInArrow(run, result)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document of ``documents`` packed into sequences of at most 2,048 tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack(spark, document_pieces(documents, tokenizer_json("byte_bpe_50k.json", tokenizer_dir)))
