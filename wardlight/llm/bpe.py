"""Column functions for byte-level BPE: encoding, decoding, and incremental editing.

Token ids match tiktoken for the same ranks and split pattern, excluding special tokens. Rows are
processed independently, so there is no shuffle, and duplicate rows and other columns are
preserved. Null texts and null id lists are treated as empty.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from wardlight.llm.arrays import to_binary_array, to_byte_buffer, chunks, run_offsets
from wardlight.llm.prefix_encoder import MergeVocabulary, PrefixEncoder
from wardlight.llm.segments import ID_TYPE, SegmentEncoder

_EDITABLE_SCHEMA = "struct<text: string, last_tokens: array<int>, ids: array<int>>"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(text: Column | str, vocabulary: MergeVocabulary) -> Column:
    """Encode a text column as arrays of token ids."""

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SegmentEncoder(
            partial(_encode_segments, encoder=PrefixEncoder(vocabulary))
        )
        for texts in batches:
            for rows in chunks(texts):
                ids, offsets = encoder.encode(texts[rows])
                yield pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each use of the ids.
    return bpe_encode.asNondeterministic()(text)


def decode(ids: Column | str, vocabulary: MergeVocabulary) -> Column:
    """Decode token ids to bytes, returning null if any id is null or out of vocabulary."""
    tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
    unknown_id = len(tokens) - 1

    @arrow_udf("binary")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in chunks(batch):
                ids = pc.list_flatten(batch[rows]).fill_null(-1).to_numpy()
                ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                id_offsets = run_offsets(
                    pc.list_value_length(batch[rows]).fill_null(0).to_numpy()
                )
                is_valid = np.diff(run_offsets(ids == unknown_id)[id_offsets]) == 0
                data, offsets = to_byte_buffer(tokens.take(ids))
                yield pc.if_else(
                    is_valid, to_binary_array(data, offsets[id_offsets]), None
                ).cast("binary")

    return bpe_decode(ids)


def to_editable_text(text: Column | str, vocabulary: MergeVocabulary) -> Column:
    """Encode text as the struct of `text`, `last_tokens` and `ids` that `edit` expects.

    `last_tokens` has one entry per byte: the last token of the prefix ending at that byte.
    """
    return append(lit(None).cast(_EDITABLE_SCHEMA), text, vocabulary)


def append(encoded: Column, text: Column | str, vocabulary: MergeVocabulary) -> Column:
    """Append text to a `to_editable_text` struct, with the same result as a full re-encode."""
    null_position = lit(None).cast("int")
    return edit(encoded, null_position, null_position, text, vocabulary)


def edit(
    encoded: Column,
    start: Column | str,
    end: Column | str,
    replacement: Column | str,
    vocabulary: MergeVocabulary,
) -> Column:
    """Replace code points [`start`, `end`) of a `to_editable_text` struct with `replacement`.

    Only the words adjacent to the edit are re-encoded. Positions are clamped to the text bounds. A
    null `start` means the end of the text. If `end` is null or before `start`, nothing is removed.
    """
    dtype = pa.struct(
        {"text": pa.string(), "last_tokens": _TOKEN_IDS_TYPE, "ids": _TOKEN_IDS_TYPE}
    )

    @arrow_udf(_EDITABLE_SCHEMA)
    def bpe_edit(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        encoder = PrefixEncoder(vocabulary)
        for batch in batches:
            all_text = pc.binary_join_element_wise(
                batch[0], batch[-1], "", null_handling="replace"
            )
            for rows in chunks(all_text):
                edits = zip(*(column[rows].to_pylist() for column in batch))
                yield pa.array([_apply_edit(encoder, *row) for row in edits], dtype)

    return bpe_edit.asNondeterministic()(
        encoded.text, encoded.last_tokens, start, end, replacement
    )


def _encode_segments(segments: pa.Array, encoder: PrefixEncoder) -> pa.Array:
    id_lists = pa.array(
        [encoder.ids(encoder.table(text)) for text in segments.to_pylist()],
        _TOKEN_IDS_TYPE,
    )
    ids = id_lists.values.to_numpy().astype(ID_TYPE)
    return to_binary_array(
        ids, id_lists.offsets.to_numpy().astype(np.int64) * ID_TYPE.itemsize
    )


def _apply_edit(
    encoder: PrefixEncoder,
    text: str | None,
    last_tokens: list[int] | None,
    start: int | None,
    end: int | None,
    replacement: str | None,
) -> tuple[str, list[int], list[int]]:
    text, replacement = text or "", replacement or ""
    start = len(text) if start is None else min(max(start, 0), len(text))
    end = min(max(end or 0, start), len(text))
    last_tokens = encoder.edit(text, last_tokens or [], start, end, replacement)
    return (
        text[:start] + replacement + text[end:],
        last_tokens,
        encoder.ids(last_tokens),
    )
