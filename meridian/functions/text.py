"""Text helpers: literal splitting, message payload parsing, keyword matching."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The keywords the message jobs track.
TRACKED_KEYWORDS = ("ghost", "demon", "mystery")

# A keyword counts as mentioned when no letter, digit or underscore touches it.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_empty(col: Column | str, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``, keeping empty fields.

    An empty string gives one empty field, as a line splitter would.
    """
    return F.split(_col(col), re.escape(sep), -1)


def token(tokens: Column, i: int) -> Column:
    """Zero-based element ``i`` of an array, NULL when it is too short."""
    return F.get(tokens, i)


def json_object(raw: Column, fields: str) -> Column:
    """The ``fields`` of a text that is exactly one JSON object, NULL for any other text."""
    # As the only element of an array, an object can't have anything after it.
    whole = F.from_json(
        F.concat(F.lit("["), raw, F.lit("]")),
        f"ARRAY<STRUCT<{fields}>>",
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"},
    )
    one = (F.size(whole) == 1) & F.ltrim(raw).startswith("{")
    return F.when(F.coalesce(one, F.lit(False)), F.get(whole, F.lit(0)))


def parse_message(line: Column | str) -> Column:
    """A feed line as a struct of id, created_at, user_id, screen_name, lang and text.

    NULL unless the line is one JSON object with a ``text``.
    """
    found = json_object(
        _col(line), "id: LONG, created_at_ms: LONG, user: STRUCT<id: LONG, screen_name: STRING>, lang: STRING, text: STRING"
    )
    message = F.struct(
        found["id"].alias("id"),
        F.timestamp_millis(found["created_at_ms"]).alias("created_at"),
        found["user"]["id"].alias("user_id"),
        found["user"]["screen_name"].alias("screen_name"),
        found["lang"].alias("lang"),
        found["text"].alias("text"),
    )
    return F.when(found["text"].isNotNull(), message)


def author_id(payload: Column | str) -> Column:
    """The integer ``id`` of a JSON message's ``user``, NULL when there is none."""
    return json_object(_col(payload), "user: STRUCT<id: LONG>")["user"]["id"]


def parse_payload(payload: Column | str) -> Column:
    """Parse a JSON message into ``struct<text string, _invalid string>``.

    ``text`` is the top-level ``text`` field (a number becomes its decimal
    text); ``_invalid`` holds the raw payload when it is not one JSON object.
    The struct itself is NULL for an empty payload.
    """
    raw = _col(payload)
    found = json_object(raw, "text: STRING")
    parsed = F.struct(found["text"].alias("text"), F.when(found.isNull(), raw).alias("_invalid"))
    return F.when(F.length(F.trim(raw)) > 0, parsed)


def json_text(payload: Column | str) -> Column:
    """The message text of a JSON payload, NULL when there is none."""
    return parse_payload(payload)["text"]


def keyword_pattern(keywords: Sequence[str]) -> str:
    """Java regex matching any keyword as a whole word in lower-cased text."""
    alts = "|".join(re.escape(k.lower()) for k in keywords)
    return f"(^|[^\\p{{L}}\\p{{N}}_])({alts})(?!{_WORD_CHAR})"


def mentions_any(text: Column | str, keywords: Sequence[str] = TRACKED_KEYWORDS) -> Column:
    """True when the text mentions any keyword, ignoring case."""
    return F.lower(_col(text)).rlike(keyword_pattern(keywords))


def mentions_keyword(text: Column | str, keyword: str) -> Column:
    """True when the text mentions ``keyword``, ignoring case."""
    return mentions_any(text, [keyword])
