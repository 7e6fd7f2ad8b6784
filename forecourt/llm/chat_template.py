r"""Column expressions for lossless rendering and parsing of the ChatML template.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. To prevent control token injection, a backslash is
inserted wherever ``<`` and ``|`` are separated by zero or more backslashes; parsing removes it.
``turns`` are arrays of structs with non-null ``role`` and ``text`` fields.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_BLOCK_LENGTH = 1024


def render_conversation(turns: Column) -> Column:
    """Render the turns as a single ChatML string."""
    return F.array_join(F.transform(turns, _render_turn), "")


def loss_spans(turns: Column) -> Column:
    """Return the spans of the assistant's messages in ``render_conversation(turns)``.

    Each span has a zero-based ``start`` and a ``length``, both in code points.
    """

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_render_header(turn))
        length = F.length(escape(turn["text"]))
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.array_append(acc["spans"], span))
        end = start + length + len(TURN_END)
        return F.struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    empty_spans = (
        F.array().cast("array<struct<start: int, length: int>>").alias("spans")
    )
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("end"), empty_spans), accumulate_spans
    )["spans"]


def parse_conversation(text: Column) -> Column:
    """Parse a rendered conversation back into turns."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = F.split(F.substr(raw_turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = F.replace(
            F.replace(parts[0], F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
        )
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    raw_turns = F.array_remove(F.split(text, re.escape(TURN_END)), "")
    return F.transform(raw_turns, parse_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text of a rendered conversation's loss spans."""

    def read_spans(blocks: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda span: unescape(_read(blocks, span))), ""
        )

    # Indexing UTF-8 by code point needs a scan, so split the text into blocks once for all spans.
    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_LENGTH}}}"), 0)
    return F.transform(F.array(text_blocks), read_spans)[0]


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _read(blocks: Column, span: Column) -> Column:
    first_block, num_blocks = (
        (value / _BLOCK_LENGTH).cast("int") for value in (span.start, span.length)
    )
    block_text = F.array_join(F.slice(blocks, first_block + 1, num_blocks + 2), "")
    return block_text.substr(span.start % _BLOCK_LENGTH + 1, span.length)


def _render_header(turn: Column) -> Column:
    """Render a turn's header. A newline ends the role, so newlines within it are percent-encoded."""
    role = F.replace(
        F.replace(turn["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    return F.concat(F.lit(TURN_START), escape(role), F.lit("\n"))


def _render_turn(turn: Column) -> Column:
    return F.concat(_render_header(turn), escape(turn["text"]), F.lit(TURN_END))
