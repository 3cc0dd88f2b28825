"""Build training texts from the event logs of a chat service.

The log stores events rather than final messages: responses are streamed in chunks, regenerated,
edited and deleted. It is partitioned by conversation and sorted by sequence number, then the
events are replayed to get the final messages, which are rendered with a loss mask.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from radiocov.functions.sql import named_exprs

_PARTS_SCHEMA = (
    "conv_id bigint, part bigint, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_MAX_INT64 = (1 << 63) - 1
_BATCH_CHARACTERS = 4 << 20
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    The loss mask covers the texts of ``learned_roles``. Backslashes and every character of a
    delimiter are backslash-escaped inside texts, so no text can inject or terminate a turn.
    """

    opening: str = "###"
    separator: str = ": "
    closing: str = "</turn>"
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for delimiter in (self.opening, self.separator, self.closing):
            if len(delimiter) < 2 or "\\" in delimiter:
                raise ValueError(
                    "control strings need two characters or more, and no backslash"
                )

    @staticmethod
    def _unsafe(terminator: str, *delimiters: str) -> re.Pattern:
        """Match backslashes, delimiters and trailing prefixes that could merge with ``terminator``."""
        full_patterns = (
            f"{re.escape(delimiter)}[{re.escape(delimiter)}]*"
            for delimiter in delimiters
        )
        prefix_patterns = (
            re.escape(terminator[:length]) + r"\Z"
            for length in range(1, len(terminator))
        )
        return re.compile("|".join((r"\\", *full_patterns, *prefix_patterns)))

    @cached_property
    def _unsafe_in_role(self) -> re.Pattern:
        return self._unsafe(self.separator, self.opening, self.separator, self.closing)

    @cached_property
    def _unsafe_in_text(self) -> re.Pattern:
        return self._unsafe(self.closing, self.opening, self.closing)

    @cached_property
    def _turn(self) -> re.Pattern:
        def capture_until(delimiter: str) -> str:
            plain_chars = rf"[^\\{re.escape(delimiter[0])}]++"
            return rf"((?:{plain_chars}|\\.|(?!{re.escape(delimiter)}).)*+){re.escape(delimiter)}"

        pattern = f"{re.escape(self.opening)} {capture_until(self.separator)}{capture_until(self.closing)}\n"
        return re.compile(pattern, re.DOTALL)

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, message) pairs and return the text with its loss mask spans."""

        def escape_match(match: re.Match) -> str:
            return "\\" + "\\".join(match[0])

        turns, spans, offset = [], [], 0
        for role, text in messages:
            header = f"{self.opening} {self._unsafe_in_role.sub(escape_match, role)}{self.separator}"
            body = self._unsafe_in_text.sub(escape_match, text)
            if role in self.learned_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            turns.append(f"{header}{body}{self.closing}\n")
            offset += len(turns[-1])
        return "".join(turns), spans

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse the output of :meth:`render` back into (role, message) pairs."""
        position = 0
        while position < len(rendered):
            turn = self._turn.match(rendered, position)
            if not turn:
                raise ValueError(f"no turn starts at character {position}")
            yield unescape(turn[1]), unescape(turn[2])
            position = turn.end()


class _Event(NamedTuple):
    """A row of the event log. The field order defines the sort order for replay."""

    conv_id: int | None
    part: int
    seq: int
    turn: int
    message_id: int
    kind: str
    role: str | None
    text: str
    start: int | None
    end: int | None


def _replay_events(events: Iterable[_Event]) -> list[tuple[str, str]]:
    """Replay events and return the role and final text of each remaining message, in turn order."""
    roles, chunks = {}, {}
    for event, _ in groupby(events):
        message_key = event.turn, event.message_id
        if event.role is not None:
            roles[message_key] = event.role
        if event.kind in ("message", "regenerate"):
            chunks[message_key] = [event.text]
        elif event.kind == "delta":
            chunks.setdefault(message_key, []).append(event.text)
        elif event.kind == "edit":
            text = "".join(chunks.get(message_key, ()))
            start = max(event.start or 0, 0)
            end = len(text) if event.end is None else max(event.end, start)
            chunks[message_key] = [text[:start], event.text, text[end:]]
        elif event.kind == "delete":
            chunks.pop(message_key, None)
    return [
        (roles.get(message_key, ""), "".join(chunks[message_key]))
        for message_key in sorted(chunks)
    ]


def _partition_and_sort_events(log_df: DataFrame, turns_per_part: int) -> DataFrame:
    def optional_bigint(name: str) -> str:
        return (
            f"try_cast(`{name}` AS bigint)"
            if name in log_df.columns
            else "bigint(NULL)"
        )

    turn = f"coalesce(bigint(turn), {_MAX_INT64})"
    events_df = log_df.select(
        *named_exprs(
            conv_id="bigint(conv_id)",
            part=f"{turn} DIV {turns_per_part}",
            seq=f"coalesce(bigint(seq), {_MAX_INT64})",
            turn=turn,
            message_id=f"coalesce({optional_bigint('message_id')}, 0)",
            kind="coalesce(string(kind), 'message')",
            role="make_valid_utf8(string(role))",
            text="coalesce(make_valid_utf8(string(text)), '')",
            start=optional_bigint("start"),
            end=optional_bigint("end"),
        )
    )
    return events_df.repartition("conv_id", "part").sortWithinPartitions(
        *_Event._fields
    )


def format_chats(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 256,
) -> DataFrame:
    """Render each conversation as ``text``, with ``n_turns`` and ``loss_spans`` in code points.

    The log has columns ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``. An optional
    ``message_id`` identifies and orders the messages within a turn. Events apply in ``seq`` order:

    ``message``     sets the text
    ``delta``       appends to the text
    ``regenerate``  discards the text and restarts from the event's text
    ``edit``        replaces the code points from ``start`` up to ``end`` (all by default)
    ``delete``      removes the message

    The output has one row per ``part`` of ``turns_per_part`` turn numbers, so a very long
    conversation is spread across tasks. Concatenating its parts in order gives the full text.

    Events are deduplicated, and ties in ``seq`` are broken by the other fields. Null texts and
    roles are treated as empty, null turns and sequence numbers sort last, a null kind defaults to
    ``message``, and a null ``conv_id`` forms its own conversation. Unknown kinds leave the text
    unchanged, and extra columns are ignored. An empty log or a part with no messages yields no rows.
    """
    schema = StructType.fromDDL(_PARTS_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_batches = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        events = (_Event(*row) for batch in row_batches for row in batch)
        parts, buffered_chars = [], 0
        for key, group in groupby(events, lambda event: (event.conv_id, event.part)):
            if messages := _replay_events(group):
                text, spans = template.render(messages)
                parts.append((*key, len(messages), text, spans))
                buffered_chars += len(text)
            if buffered_chars >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_struct_array(pa.array(parts, row_type))
                parts, buffered_chars = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(parts, row_type))

    return _partition_and_sort_events(log_df, turns_per_part).mapInArrow(
        render_partition, schema
    )
