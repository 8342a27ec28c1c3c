"""Encoding and decoding with a BPE tokenizer that marks the ends of words.

Such a tokenizer lower-cases a text, drops white space and merges every word on its
own. The words that are frequent in the corpus are merged once and compiled into a
:mod:`lexicon <meridian.llm.lexicon>`, which every worker maps into memory. All
other words are merged by the tokenizer's own model when they turn up, so the ids
are exactly those of the ``tokenizers`` library.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meridian.llm.batches import per_text, record_batches
from meridian.llm.byte_bpe import byte_characters, tokenizer_json
from meridian.llm.lexicon import Lexicon, compile_lexicon
from meridian.session import fresh_dir, table_path, write_bytes

#: Words compiled into the lexicon. Any number gives the same ids.
LEXICON_WORDS = 50_000
#: Distinct words a worker remembers or counts before it starts afresh.
MEMORY_WORDS = 500_000
#: White space to Python's ``str.split``, but not to the tokenizer.
SEPARATORS = regex.compile("[\\x1c-\\x1f]")


class WordSplitter:
    """Cuts a text into the tokenizer's words and special tokens."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        steps = [step["type"] for step in settings["normalizer"]["normalizers"]]
        split, spelling = settings["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or spelling["type"] != "ByteLevel" or not split["invert"]:
            raise ValueError("only lower-casing tokenizers that mark word ends are supported")
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    def pieces(self, text: str) -> list[str]:
        """The normalized text cut at white space, which no word crosses.

        The control characters that only Python takes for white space, and special
        tokens, make the whole text one piece or several words.
        """
        if "<|" in text and any(token in text for token in self.special):
            return [w for part in self.parts(text) for w in ([part] if part in self.special else self.pieces(part))]
        if not text.isascii():
            # The library lower-cases letter by letter, without a final form of sigma.
            text = unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        return [text.lower()] if SEPARATORS.search(text) else text.lower().split()

    def in_piece(self, piece: str) -> list[str]:
        """The words of a piece."""
        return [piece] if piece in self.special else self.words(piece)


class _Words(dict):
    """Word -> packed ids, from the lexicon or by merging."""

    def __init__(self, find: Callable[[str], list[int]]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.find(word)).tobytes()
        if len(self) >= MEMORY_WORDS:
            self.clear()
        self[word] = ids
        return ids


class WordCodec(dict):
    """Encodes and decodes texts; the mapping itself holds pieces of text met before."""

    def __init__(self, definition: str, lexicon: Lexicon | None = None):
        super().__init__()
        self.split = WordSplitter(definition)
        self.lexicon = lexicon
        self.known = _Words(self.find)
        library = Tokenizer.from_str(definition)
        self.merge = library.model.tokenize
        self.spelling = byte_characters()
        self.tokens = [library.id_to_token(number) for number in range(library.get_vocab_size())]

    def merged(self, word: str) -> list[int]:
        """Ids of one word by the tokenizer's merges."""
        if word in self.split.special:
            return [self.split.special[word]]
        return [token.id for token in self.merge(word.encode("utf-8").decode("latin-1").translate(self.spelling))]

    def find(self, word: str) -> list[int]:
        """Ids of one word, looked up or merged."""
        ids = self.lexicon.find(word) if self.lexicon else None
        return self.merged(word) if ids is None else ids

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(map(self.known.__getitem__, self.split.in_piece(piece)))
        if len(self) >= MEMORY_WORDS:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> array:
        """Ids of a whole text."""
        return array("I", b"".join(map(self.__getitem__, self.split.pieces(text))))

    def decode(self, ids: array) -> str:
        """The text of ids: this kind of tokenizer shows its tokens with spaces between."""
        return " ".join(map(self.tokens.__getitem__, ids))


def frequent_words(documents: DataFrame, definition: str, most: int = LEXICON_WORDS) -> list[str]:
    """About the ``most`` frequent words of all whole texts, without those that occur once.

    Words are taken by classes of frequency, each within 5 %, and from the last class as
    many as there is room for. So no more than the result ever reaches the driver.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = WordSplitter(definition), Counter()

        def counted():
            counts = Counter()
            for piece, n in pieces.items():
                for word in split.in_piece(piece):
                    counts[word] += n
            pieces.clear()
            return record_batches(counts.items(), schema)

        for batch in batches:
            for text in batch.column(0):
                pieces.update(split.pieces(text.as_py() or ""))
                if len(pieces) >= MEMORY_WORDS:
                    yield from counted()
        yield from counted()

    counted = documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    path = fresh_dir(documents.sparkSession, "word-counts")
    counted.where("n > 1").select("word", F.floor(F.log2("n") * 16).alias("class")).write.parquet(path)
    counted = documents.sparkSession.read.schema("word string, class long").parquet(path)
    room, chosen = most, F.lit(False)
    for row in sorted(counted.groupBy("class").count().collect(), reverse=True):
        share = F.pmod(F.xxhash64("word"), F.lit(2**20)) < int(min(1.0, room / row["count"]) * 2**20)
        chosen = F.when(F.col("class") == row["class"], share).otherwise(F.col("class") > row["class"])
        room -= row["count"]
        if room <= 0:
            break
    return [row["word"] for row in counted.where(chosen).collect()]


def publish_lexicon(spark: SparkSession, words: list[str], definition: str) -> str:
    """Compile ``words`` and send the file to every executor; returns its name there."""
    codec = WordCodec(definition)
    folder = fresh_dir(spark, "lexicon")
    name = folder.rpartition("/")[2] + ".bin"
    write_bytes(spark, f"{folder}/{name}", compile_lexicon({word: codec.merged(word) for word in words}))
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


@lru_cache(maxsize=2)
def worker_codec(definition: str, lexicon_name: str) -> WordCodec:
    """One codec per worker process, with the lexicon that was sent to its executor."""
    return WordCodec(definition, Lexicon(SparkFiles.get(lexicon_name)))


def encode_texts(spark: SparkSession, documents: DataFrame, definition: str) -> DataFrame:
    """Ids of every whole text: doc_id, ids array<int>. A null text has no ids."""
    name = publish_lexicon(spark, frequent_words(documents, definition), definition)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    return per_text(documents, lambda key, text: [(key, worker_codec(definition, name).encode(text or ""))], schema)


def text_round_trips(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``, and report digests of both.

    One row per document: doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers), decoded_sha256 (of the decoded text in UTF-8).
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    definition = tokenizer_json("word_bpe_49k.json", tokenizer_dir)
    name = publish_lexicon(spark, frequent_words(documents, definition), definition)

    def rows(doc_id, text):
        codec = worker_codec(definition, name)
        ids = codec.encode(text or "")
        decoded = codec.decode(ids).encode("utf-8")
        yield doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )
    return per_text(documents, rows, schema)
