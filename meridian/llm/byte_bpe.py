"""Token ids of whole texts under a byte-level BPE tokenizer.

The tokenizer is defined by a file of the ``tokenizers`` library. Its ids are
computed by ``tiktoken`` from the same vocabulary, about ten times as fast.
Only texts with a very long word go through ``tokenizers`` itself, whose
merging stays near linear in the length of a word.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text into words; possessive, so it never backtracks far.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

LONG_WORD = regex.compile(r"\p{L}{2000}|\p{N}{2000}|[^\s\p{L}\p{N}]{2000}|\s{2000}")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of tokenizer ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(kept)]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        pre = settings["pre_tokenizer"]
        if settings["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"]:
            raise ValueError("only plain byte-level tokenizers are supported")
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        as_byte = {c: b for b, c in byte_characters().items()}
        ranks = {
            bytes(map(as_byte.__getitem__, token)): rank
            for token, rank in settings["model"]["vocab"].items()
            if token not in special
        }
        self.library = Tokenizer.from_str(definition)
        self.core = tiktoken.Encoding("text", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        spaced = all(text.find(" ", at, at + 1000) >= 0 for at in range(0, len(text) - 999, 1000))
        if not spaced and LONG_WORD.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return self.core.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process and definition."""
    return TextEncoder(definition)
