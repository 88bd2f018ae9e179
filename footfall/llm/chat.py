"""Format conversations as training text with loss mask spans.

Spark sorts and escapes the turns. The text is then assembled column by column: offsets are computed
from the segment lengths, and each column of segments is scattered into a single preallocated Arrow
buffer. No Python code runs per turn.

Very long conversations are split into sections that can be formatted by separate tasks.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from footfall.llm.batches import (
    as_text,
    configure_workers,
    iter_slices,
    to_struct_array,
)

TURNS_PER_ROW = 1024

_SLICE_BYTES = 1 << 20
_MAX_SECTION_ID = 2**63 - 1
_CONTENT = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and escaping rules for formatting chat turns.

    A turn is ``role_start``, the role, ``role_end``, a newline, the text, ``turn_end`` and a final
    newline. To prevent turn injection, these markers and the ``reserved`` strings are escaped in
    roles and texts with a backslash after their first character. Existing backslashes are doubled.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for marker in (self.role_end, self.turn_end):
            if any(
                marker.startswith(marker[start:]) for start in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker} ends as it begins, so a text could run into it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in a text column."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        return F.regexp_replace(
            text, rf"(?=[{first_chars}\\])(?:{'|'.join(patterns)}|\\)", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role_and_text = F.substr(turn, F.lit(len(self.role_start) + 1))
            fields = F.split(role_and_text, re.escape(f"{self.role_end}\n"), 2)
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.array_remove(F.split(formatted, re.escape(f"{self.turn_end}\n")), "")
        return F.transform(turns, parse_turn)

    def loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss mask span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )


def _assemble_turns(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    """Concatenate sorted turns into one row per piece. ``opens`` flags each piece's first turn."""
    segments = [
        pa.repeat(template.role_start, len(turns)),
        turns["role"],
        pa.repeat(f"{template.role_end}\n", len(turns)),
        turns["text"],
        pa.repeat(f"{template.turn_end}\n", len(turns)),
    ]
    stride = len(segments)
    sources = [to_utf8_bytes(segment) for segment in segments]
    byte_offsets = lengths_to_offsets(
        np.column_stack([source.lengths for source in sources]).ravel()
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for column, source in enumerate(sources):
        target[concat_ranges(byte_offsets[column:-1:stride], source.lengths)] = (
            source.values
        )

    piece_starts = np.flatnonzero(turns["opens"])
    piece_offsets = np.append(piece_starts, len(turns))
    text_offsets = pa.array(byte_offsets[piece_offsets * stride], pa.int32()).buffers()[
        1
    ]

    char_offsets = lengths_to_offsets(
        np.column_stack([*map(pc.utf8_length, segments)]).ravel()
    )
    loss_turns = np.flatnonzero(turns["trained"])
    base_offsets = np.repeat(
        char_offsets[piece_starts * stride], np.diff(piece_offsets)
    )[loss_turns]
    spans = to_struct_array(
        start=char_offsets[loss_turns * stride + _CONTENT] - base_offsets,
        end=char_offsets[loss_turns * stride + _CONTENT + 1] - base_offsets,
    )
    return pa.record_batch(
        {
            **{
                name: turns[name].take(piece_starts)
                for name in ("conv_id", "section", "piece")
            },
            "n_turns": np.diff(piece_offsets),
            "text": pa.StringArray.from_buffers(
                len(piece_starts), text_offsets, buffer
            ),
            "loss_spans": RaggedArray(
                spans, np.searchsorted(loss_turns, piece_offsets)
            ).to_arrow(),
        }
    )


def _rebatch_at_piece_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of turns into small batches without splitting a piece across batches."""
    pending = []
    for batch in batches:
        for rows in iter_slices(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            turns = batch[rows]
            piece_starts = np.flatnonzero(turns["opens"])
            if len(piece_starts):
                if pending or piece_starts[-1]:
                    yield pa.concat_batches([*pending, turns[: piece_starts[-1]]])
                pending, turns = [], turns[piece_starts[-1] :]
            pending.append(turns)
    if pending:
        yield pa.concat_batches(pending)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as training text.

    Returns ``conv_id, section, piece, n_turns, text, loss_spans``. Each span covers the content of
    one turn by a trained role, as ``start`` and exclusive ``end`` code point offsets into ``text``.

    A typical conversation produces one row. Longer ones get a ``section`` per ``turns_per_row``
    turn numbers, and a section that exceeds that size due to duplicate turn numbers is split into
    multiple ``piece`` rows. Concatenating the texts by section and piece gives the conversation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    configure_workers(turns.sparkSession)
    normalized = turns.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        as_text("role").alias("role"),
        as_text("text").alias("text"),
    ).withColumn(
        "section",
        F.coalesce(F.expr(f"turn div {turns_per_row}"), F.lit(_MAX_SECTION_ID)),
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    row_index = (
        F.row_number().over(
            Window.partitionBy("conv_id", "section").orderBy(*sort_keys)
        )
        - 1
    )
    sorted_turns = (
        normalized.withColumn("place", row_index)
        .sortWithinPartitions("conv_id", "section", *sort_keys)
        .select(
            "conv_id",
            "section",
            F.expr(f"place div {turns_per_row}").alias("piece"),
            (F.col("place") % turns_per_row == 0).alias("opens"),
            F.col("role").isin(*template.trained_roles).alias("trained"),
            template.escape(F.col("role")).alias("role"),
            template.escape(F.col("text")).alias("text"),
        )
    )
    return sorted_turns.mapInArrow(
        lambda batches: (
            _assemble_turns(batch, template)
            for batch in _rebatch_at_piece_boundaries(batches)
        ),
        f"conv_id {normalized.schema['conv_id'].dataType.simpleString()}, section bigint, piece bigint,"
        " n_turns bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>",
    )
