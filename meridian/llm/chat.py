"""Chat conversations as training text, with a loss mask, and back.

A :mod:`template <meridian.llm.template>` marks where each turn starts and ends and
which text the model should learn. Marks that occur inside a role or a text are
escaped, so the conversation can be read back from the output.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meridian.llm.batches import record_batches
from meridian.llm.template import Render, compile_template

TURN_END = "</turn>\n"
CHAT_TEMPLATE = """\
{% for message in messages %}### {{ message.role | role }}: \
{% if message.role == "assistant" %}{% generation %}{{ message.text | text }}{% endgeneration %}\
{% else %}{{ message.text | text }}{% endif %}</turn>
{% endfor %}"""

TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)</turn>\n", re.S)


def escape_text(text: str) -> str:
    """``text`` without any turn mark: a backslash breaks up each one."""
    return text.replace("\\", "\\\\").replace("</", "<\\/").replace("##", "#\\#")


def escape_role(role: str) -> str:
    return escape_text(role).replace(":", "\\:")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


@lru_cache(maxsize=8)
def chat_template(source: str = CHAT_TEMPLATE) -> Render:
    return compile_template(source, {"role": escape_role, "text": escape_text})


def read_turns(parts: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, str, list[str], int]]:
    """Turns of formatted text: role, text, the texts under the loss mask, characters used.

    ``parts`` is the output of :data:`CHAT_TEMPLATE`; one turn is held at a time.
    """
    text, learned = "", []
    for part, generated in parts:
        text += part
        if generated:
            learned.append(unescape(part))
        while (end := text.find(TURN_END)) >= 0:
            turn, text = text[: end + len(TURN_END)], text[end + len(TURN_END) :]
            role, said = TURN.fullmatch(turn).groups()
            yield unescape(role), unescape(said), learned, len(turn)
            learned = []


def in_order(conversations: DataFrame) -> DataFrame:
    """conv_id, role and text, with each conversation's rows together and by turn."""
    rows = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = ((row[0].as_py(), row[1], row[2]) for batch in batches for row in zip(*batch.columns))
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        yield conv_id, ({"role": role.as_py() or "", "text": text.as_py() or ""} for _, role, text in turns)


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """The formatted text of every conversation: conv_id, part, text, generated.

    ``part`` numbers a conversation's pieces of text from 0; ``generated`` is the loss
    mask. Rows without an id form one conversation, null roles and texts are empty,
    and repeated rows are all kept. Only conv_id, turn, role and text are read.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("generated", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = chat_template(template)
        rows = (
            (conv_id, number, text, generated)
            for conv_id, messages in _conversations(batches)
            for number, (text, generated) in enumerate(render({"messages": messages}))
        )
        yield from record_batches(rows, schema)

    return in_order(conversations).mapInArrow(run, from_arrow_schema(schema))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back from the output, and report what it holds.

    One row per conversation: conv_id, n_turns, turns_sha256 (role, newline, text and
    newline of each turn), loss_chars and loss_sha256 (text under the loss mask),
    formatted_chars. A conversation is streamed turn by turn, whatever its length.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )

    def digest(conv_id: int | None, messages: Iterator[dict]) -> tuple:
        turns, loss, count, loss_chars, characters = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for role, text, learned, size in read_turns(chat_template()({"messages": messages})):
            turns.update(f"{role}\n{text}\n".encode())
            for part in learned:
                loss.update(part.encode())
                loss_chars += len(part)
            count, characters = count + 1, characters + size
        return conv_id, count, turns.hexdigest(), loss_chars, loss.hexdigest(), characters

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches((digest(*found) for found in _conversations(batches)), schema)

    return in_order(conversations).mapInArrow(run, from_arrow_schema(schema))
