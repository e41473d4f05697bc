"""Chat template rendering with round-trip validation.

Each record is rendered, parsed back and compared with its source. Turns that fail the round trip,
because they contain a delimiter or text resembling an escape sequence, are retried at increasing
escape levels until they pass. All other text is left unchanged.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from claimtrail.arguments import require_range
from claimtrail.llm.batches import chunk_by_size, iter_rows
from claimtrail.llm.columns import int_divide, text_or_empty

Turn = tuple[str, str]

UNNUMBERED_PART = 2**63 - 1
# An escaped character is written as its code point, such as &#60; for "<".
_ESCAPE = r"&#([0-9]{1,6});"
_RAW, _CONTROL_STRINGS, _MARKER_CHARACTERS = range(3)
_BATCH_CHARS = 1 << 22
_RECORD_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "piece": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_escaped": pa.int64(),
    }
)


class RenderedConversation(NamedTuple):
    text: str
    loss_spans: list[tuple[int, int]]
    n_escaped: int


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(start role separator text end gap)*``, ChatML by default.

    ``start``, ``end`` and the ``reserved`` strings are control strings, which must be escaped in
    roles and text. Training loss is computed on the text of turns whose role is in ``loss_roles``.
    """

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>"
    gap: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.separator, *self.controls)
        if not all(markers) or any(
            set(marker) <= set("&#0123456789;") for marker in markers
        ):
            raise ValueError(
                "Each marker needs a character that escapes such as &#60; don't use"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    def render(self, turns: Sequence[Turn]) -> RenderedConversation:
        """Render ``turns`` at the lowest escape levels that round-trip through ``parse``."""
        levels = [_RAW] * len(turns)
        while self.parse((rendered := self._write(turns, levels)).text) != list(turns):
            conflicts = [
                idx
                for idx, turn in enumerate(turns)
                if self.parse(self._write([turn], [levels[idx]]).text) != [turn]
            ]
            if not conflicts or any(
                levels[idx] == _MARKER_CHARACTERS for idx in conflicts
            ):
                raise ValueError(f"{self} is ambiguous however its content is escaped")
            for idx in conflicts:
                levels[idx] += 1
        return rendered

    def parse(self, text: str) -> list[Turn] | None:
        """Parse text into turns, left to right. Returns None if it doesn't match the grammar."""
        turns, position = [], 0
        while position < len(text):
            role_start = position + len(self.start)
            role_end = text.find(self.separator, role_start)
            if role_end < 0 or not text.startswith(self.start, position):
                return None
            body_start = role_end + len(self.separator)
            body_end = text.find(self.end, body_start)
            if body_end < 0 or not text.startswith(self.gap, body_end + len(self.end)):
                return None
            role, body = text[role_start:role_end], text[body_start:body_end]
            if any(control in role or control in body for control in self.controls):
                return None
            turns.append((unescape(role), unescape(body)))
            position = body_end + len(self.end) + len(self.gap)
        return turns

    def _write(
        self, turns: Sequence[Turn], levels: Sequence[int]
    ) -> RenderedConversation:
        segments, spans, position = [], [], 0
        for (role, text), level in zip(turns, levels):
            header = self.start + _escape(role, (self.separator, *self.controls), level)
            body = _escape(text, self.controls, level)
            position += len(header) + len(self.separator)
            if role in self.loss_roles:
                spans.append((position, position + len(body)))
            position += len(body) + len(self.end) + len(self.gap)
            segments += (header, self.separator, body, self.end, self.gap)
        return RenderedConversation(
            "".join(segments), spans, sum(level != _RAW for level in levels)
        )


CHATML = ChatTemplate()


def unescape(text: str) -> str:
    return re.sub(_ESCAPE, lambda match: chr(int(match[1])), text)


def _escape(text: str, markers: Sequence[str], level: int) -> str:
    """Escape each marker's first character or, at the highest level, every marker character."""
    if level == _RAW:
        return text
    to_escape = markers if level == _CONTROL_STRINGS else "".join(markers)
    pattern = "|".join([_ESCAPE, *map(re.escape, to_escape)])
    return re.sub(f"(?s)(?={pattern}).", lambda match: f"&#{ord(match[0])};", text)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML, *, max_turns: int = 1024
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) as training records.

    Output columns are ``conv_id``, ``part``, ``piece``, ``text``, ``loss_spans`` (half-open code
    point ranges in ``text``) and ``n_escaped`` (the number of escaped turns). Most conversations
    produce one record. Longer ones are split into records ordered by ``part`` and ``piece``: each
    range of ``max_turns`` turn numbers is an independently rendered part, which is split into
    pieces if duplicate turn numbers take it over ``max_turns`` rows.

    A null text or role is treated as empty. Rows with a null ``conv_id`` form one conversation, and
    rows with a null ``turn`` sort last. Ties are broken by role and text, and duplicate rows are
    kept. Text is never truncated. Other columns are ignored, and empty input gives an empty result.
    """
    require_range("max_turns", max_turns, 1)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, part), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            piece = 0
            while turns := [row[2:] for row in islice(rows, max_turns)]:
                record_key = {"conv_id": conv_id, "part": part, "piece": piece}
                yield record_key | template.render(turns)._asdict()
                piece += 1

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            iter_records(batches), _BATCH_CHARS, lambda row: len(row["text"])
        ):
            yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    part = coalesce(int_divide(col("turn"), max_turns), lit(UNNUMBERED_PART))
    return (
        turns_df.select(
            col("conv_id").cast("bigint").alias("conv_id"),
            part.alias("part"),
            "turn",
            coalesce("role", lit("")).alias("role"),
            text_or_empty().alias("text"),
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(render, from_arrow_schema(_RECORD_SCHEMA))
    )
