"""Column expressions shared by batch and streaming jobs (all JVM-side)."""
from meridian.functions.text import (
    json_text,
    keyword_pattern,
    mentions_any,
    mentions_keyword,
    parse_payload,
    split_keep_empty,
    token,
)
from meridian.functions.time import floor_to_seconds

__all__ = [
    "floor_to_seconds",
    "json_text",
    "keyword_pattern",
    "mentions_any",
    "mentions_keyword",
    "parse_payload",
    "split_keep_empty",
    "token",
]
