"""Token ids in compact binary files, with word-aligned coding.

Ids are packed into 64-bit words. The top four bits of a word select how many ids
it holds and how wide each is: many small ids or few large ones; an id that is too
wide to share a word gets an escape word of its own. Words restart at every block
of 256 ids, and the file keeps where each block's words begin, so all blocks are
coded and decoded side by side with numpy.

A file is a row of records, each followed by a newline byte. A record starts with
the header ``b"S8B1"``, then little-endian: documents (u4), blocks (u4), words (u8);
then, per document, whether it has an id (u1), its id (i8) and its number of tokens
(u4); then each block's first word (u4) and the words (u8). The files of a folder,
in order of their names, hold the documents in ascending order of their ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.batches import record_batches
from meridian.llm.byte_bpe import text_encoder, tokenizer_json
from meridian.session import fresh_dir, table_path

BLOCK = 256
END_ID = 0
#: Ids in a word for each selector, and the bits of each. The last one is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

MAGIC = b"S8B1"
HEADER = struct.Struct("<4sIIQ")
#: Ids gathered before a record is written, and records in a file.
RECORD_IDS = 1 << 20
FILE_RECORDS = 16


def pack_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code ids below 2**60 as (each block's first word, words)."""
    if not len(ids):
        return np.zeros(0, "<u4"), np.zeros(0, "<u8")
    ids = ids.astype(np.uint64)
    if int(ids.max()) >> 60:
        raise ValueError("an id needs more than 60 bits")
    padded = np.concatenate([ids, np.zeros(COUNTS[0], np.uint64)])
    selector = np.full(len(ids), len(COUNTS) - 1, np.uint8)
    for number in range(len(COUNTS) - 2, -1, -1):
        wide = np.concatenate([[0], np.cumsum(padded >> np.uint64(WIDTHS[number]) != 0, dtype=np.int32)])
        fits = wide[COUNTS[number] : COUNTS[number] + len(ids)] == wide[: len(ids)]
        if not fits.any():
            break
        selector[fits] = number
    starts = np.arange(0, len(ids), BLOCK)
    ends = np.minimum(starts + BLOCK, len(ids))
    at, left, found = starts, ends, []
    while len(at):
        found.append(at)
        at = at + COUNTS[selector[at]]
        at, left = at[at < left], left[at < left]
    at = np.sort(np.concatenate(found))
    end = ends[at // BLOCK]
    words = selector[at].astype(np.uint64) << np.uint64(60)
    for number in np.unique(selector[at]):
        chosen = np.flatnonzero(selector[at] == number)
        for place in range(COUNTS[number]):
            source = at[chosen] + place
            shifted = padded[source] << np.uint64(place * WIDTHS[number])
            words[chosen] |= np.where(source < end[chosen], shifted, np.uint64(0))
    return np.searchsorted(at, starts).astype("<u4"), words.astype("<u8")


def unpack_words(blocks: np.ndarray, words: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids behind :func:`pack_words`, as unsigned 64-bit integers."""
    ids = np.zeros(n_ids, np.uint64)
    if not n_ids:
        return ids
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    block = np.repeat(np.arange(len(blocks)), np.diff([*blocks.astype(np.int64), len(words)]))
    at = block * BLOCK + before[:-1] - before[blocks.astype(np.int64)][block]
    end = np.minimum((block + 1) * BLOCK, n_ids)
    for number in np.unique(selector):
        chosen = np.flatnonzero(selector == number)
        mask = np.uint64((1 << int(WIDTHS[number])) - 1)
        for place in range(COUNTS[number]):
            target = at[chosen] + place
            inside = target < end[chosen]
            ids[target[inside]] = (words[chosen[inside]] >> np.uint64(place * WIDTHS[number])) & mask
    return ids


def write_record(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One record with the given documents, in the order given."""
    blocks, words = pack_words(np.concatenate(documents))
    return b"".join(
        [
            HEADER.pack(MAGIC, len(documents), len(blocks), len(words)),
            np.array([key is not None for key in doc_ids], "u1").tobytes(),
            np.array([key or 0 for key in doc_ids], "<i8").tobytes(),
            np.array([len(ids) for ids in documents], "<u4").tobytes(),
            blocks.tobytes(),
            words.tobytes(),
        ]
    )


def read_records(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of every document in a file, in its order."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, count, at)
        at += values.nbytes
        return values

    while at < len(data):
        magic, documents, blocks, words = HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError("not a token file, or a damaged one")
        at += HEADER.size
        known, keys, lengths = take("u1", documents), take("<i8", documents), take("<u4", documents)
        ids = unpack_words(take("<u4", blocks), take("<u8", words), int(lengths.sum())).astype("<u4")
        ends = np.cumsum(lengths, dtype=np.int64)
        for has_id, key, end, length in zip(known, keys, ends, lengths):
            yield int(key) if has_id else None, ids[end - length : end]
        at += 1


def write_token_files(documents: DataFrame, path: str, definition: str) -> None:
    """Encode every whole text, and write the ids in ascending order of ``doc_id``.

    Each document ends with id 0; a null text counts as empty. Null ids come first,
    repeated ids stay next to each other. Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)

        def records():
            keys, waiting, size = [], [], 0
            for batch in batches:
                for key, text in zip(*batch.columns):
                    keys.append(key.as_py())
                    waiting.append(np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)))
                    size += len(waiting[-1])
                    if size >= RECORD_IDS:
                        yield write_record(keys, waiting)
                        keys, waiting, size = [], [], 0
            if waiting:
                yield write_record(keys, waiting)

        for record in records():
            yield pa.RecordBatch.from_pydict({"value": pa.array([record], pa.binary())})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    records = ordered.mapInArrow(run, "value binary")
    # The text writer puts a string's bytes into the file as they are, with a newline after each row.
    records.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def file_order(path: str) -> list[Column]:
    """The order in which files were written: by the numbers of the task and of its file.

    Names don't sort that way, as from 100,000 tasks on they differ in length.
    """
    return [F.regexp_extract(path, pattern, 1).try_cast("long") for pattern in (r"part-(\d+)[^/]*$", r"-c(\d+)[^-/]*$")]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before, ``ids_crc32`` is the checksum
    of the document's ids as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema(
        [("file", pa.string())] + [(name, pa.int64()) for name in ("doc_id", "inside", "n_tokens", "ids_crc32")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for file, content in zip(*batch.columns):
                    inside, name = 0, file.as_py()
                    for key, ids in read_records(content.as_buffer()):
                        yield name, key, inside, len(ids), zlib.crc32(ids.tobytes())
                        inside += len(ids)

        yield from record_batches(rows(), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    found = files.select("path", "content").mapInArrow(
        run, "file string, doc_id long, inside long, n_tokens long, ids_crc32 long"
    )
    index = fresh_dir(spark, "token-index")
    found.write.parquet(index)
    found = spark.read.parquet(index)
    before = Window.orderBy(*file_order("file")).rowsBetween(Window.unboundedPreceding, -1)
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    firsts = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    return found.join(firsts, "file").select(
        "doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to token files and report what they hold.

    One row per document: doc_id, start, n_tokens (with the end id), ids_crc32.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    path = fresh_dir(spark, "token-files")
    write_token_files(documents, path, tokenizer_json("byte_bpe_50k.json", tokenizer_dir))
    return read_token_files(spark, path)
