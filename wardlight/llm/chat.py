"""Format conversations as training text, with a loss mask over the assistant's messages.

To avoid building a string per turn, segment lengths are accumulated into offsets, and each column
(delimiters, roles, texts) is scattered into a single preallocated Arrow buffer.

Control strings inside a role or text are escaped to prevent injection: each gets a backslash after
its first character, and existing backslashes are doubled. `parse_turns` reverses both steps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    first,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from wardlight.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    chunks,
    run_offsets,
    concat_ranges,
    rebatch_by_run,
)

_ESCAPE = "\\"
_KEY_COLUMNS = ("conv_id", "part", "is_whole")
_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as `turn_start`, role, `role_end`, text and `turn_end`.

    `reserved` lists other strings that a tokenizer or model may interpret as control strings.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (i != j and right in left):
                raise ValueError(
                    f"The control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped inside a turn."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, texts: pa.Array) -> pa.Array:
        """The texts with all control strings broken up."""
        texts = pc.replace_substring(texts, _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of (`conv_id`, `turn`, `role`, `text`), with turn numbers starting near 0.

    The result has `conv_id`, `text`, and `loss_spans`: the `start` and exclusive `end`, in code
    points, of each message from the trained role. A conversation normally yields one row with
    `is_whole` set. One that exceeds `turns_per_part` turns is split into several rows, built by
    different tasks; concatenating their texts in `part` order gives the full conversation.

    Null roles and texts are treated as empty, and null turn numbers sort first. Rows with duplicate
    turn numbers are all kept, ordered by role and text. Rows with a null `conv_id` form one
    conversation. Other columns are ignored.
    """
    banded_df = turns.selectExpr(
        "conv_id",
        f"greatest(turn, 0) div {turns_per_part} AS band",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    # A sentinel row with a null role in band 0 marks a conversation that continues in later bands.
    sentinels_df = (
        banded_df.filter("band > 0").selectExpr("conv_id", "0L AS band").distinct()
    )
    sort_keys = isnotnull("role"), "turn", "role", "text"
    band_window = Window.partitionBy("conv_id", "band").orderBy(*sort_keys)
    unbounded_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_sentinel = first("role").over(unbounded_window).isNull()
    fits_one_part = count("*").over(unbounded_window) <= turns_per_part
    ordered_df = (
        banded_df.unionByName(sentinels_df, allowMissingColumns=True)
        .withColumns(
            {
                "place": row_number().over(band_window) - 1 - has_sentinel.cast("int"),
                "is_whole": (col("band") == 0) & fits_one_part & ~has_sentinel,
            }
        )
        .filter("place >= 0")
        .withColumn("part", expr(f"struct(band, place div {turns_per_part} AS slice)"))
        .selectExpr(
            *_KEY_COLUMNS, "role", "text", f"place % {turns_per_part} = 0 AS opens"
        )
    )
    schema = StructType(
        [
            *ordered_df.select(*_KEY_COLUMNS).schema,
            *StructType.fromDDL(_FORMATTED_SCHEMA),
        ]
    )
    return ordered_df.mapInArrow(partial(_format_batches, template=template), schema)


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into its original turns, as an array of (`role`, `text`) structs."""
    start, separator, end = (rf"\Q{delimiter}\E" for delimiter in template.controls[:3])
    roles, texts = (
        regexp_extract_all(text, lit(f"(?s){start}(.*?){separator}(.*?){end}"), group)
        for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda r, t: struct(_unescape(r).alias("role"), _unescape(t).alias("text")),
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, joined without a separator and unescaped."""
    parts = transform(
        loss_spans, lambda span: text.substr(span.start + 1, span.end - span.start)
    )
    return _unescape(array_join(parts, ""))


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _format_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    return (
        _format_batch(turns, template) for turns in rebatch_by_run(batches, "opens")
    )


def _format_batch(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    start, sep, end = (
        pa.repeat(delimiter, len(turns)) for delimiter in template.controls[:3]
    )
    columns = [
        start,
        template.escape(turns["role"]),
        sep,
        template.escape(turns["text"]),
        end,
    ]
    byte_offsets = _segment_offsets([pc.binary_length(column) for column in columns])
    buffer = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, column in enumerate(columns):
        target_offsets = byte_offsets[i : -1 : len(columns)]
        for rows in chunks(column):
            data, offsets = to_byte_buffer(column[rows])
            buffer[concat_ranges(target_offsets[rows], np.diff(offsets))] = data

    first_turns = np.flatnonzero(turns["opens"])
    bounds = np.append(first_turns, len(turns))
    texts = to_binary_array(buffer, byte_offsets[len(columns) * bounds]).cast(
        pa.string()
    )

    char_offsets = _segment_offsets([pc.utf8_length(column) for column in columns])
    turn_starts, _, _, text_starts, text_ends = (
        char_offsets[:-1].reshape(-1, len(columns)).T
    )
    part_starts = turn_starts[first_turns].repeat(np.diff(bounds))
    is_trained = np.asarray(pc.equal(turns["role"], template.trained_role))
    spans = pa.StructArray.from_arrays(
        [text_starts - part_starts, text_ends - part_starts], ["start", "end"]
    )
    loss_spans = pa.ListArray.from_arrays(
        run_offsets(is_trained)[bounds], spans.filter(is_trained)
    )

    keys = turns.select(_KEY_COLUMNS).take(first_turns)
    return keys.append_column("text", texts).append_column("loss_spans", loss_spans)


def _segment_offsets(lengths: list[pa.Array]) -> np.ndarray:
    """Return segment offsets in turn order, given one array of lengths per segment type."""
    return run_offsets(
        np.column_stack([column.to_numpy() for column in lengths]).ravel()
    )
