"""Tokenises documents and splits them into pieces no longer than a training sequence."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlight.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    run_offsets,
    run_ids,
    concat_ranges,
    iter_text_chunks,
)
from wardlight.llm.segments import ID_TYPE, SegmentEncoder, find_segment_boundaries

_CHUNK_FIELDS = "piece int, start long, length long, ids binary"
_SEGMENTS_PER_CALL = 128


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each (`doc_id`, `text`) row, append `eos_id`, and split it to fit `capacity`.

    Only documents longer than `capacity` are split. The first piece may be shorter; the rest are
    full length. The result has `doc_id`, `piece` (zero-based), `start` (token offset in the
    document), `length`, and `ids` as little-endian unsigned 32-bit integers.

    Null or empty text yields just `eos_id`, special token strings are encoded as ordinary text,
    duplicate rows produce duplicate pieces, and other columns are ignored. Requires a plain
    byte-level tokenizer, which is loaded on the driver and serialised to the tasks.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pre_tokenizer = tokenizer.pre_tokenizer
    uses_byte_level_regex = (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    # Byte-level tokens use one character per byte, so string length equals byte length.
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = np.array([len(token) for token in tokens])

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_tokenizer = Tokenizer.from_str(tokenizer_json)
        task_tokenizer.encode_special_tokens = True
        encoder = SegmentEncoder(
            partial(_encode_segments, tokenizer=task_tokenizer, token_bytes=token_bytes)
        )
        for chunk in iter_text_chunks(batches):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            yield _pieces(chunk["doc_id"], ids, np.diff(offsets) + 1, capacity)

    documents = documents.select("doc_id", "text")
    schema = StructType(
        [documents.schema["doc_id"], *StructType.fromDDL(_CHUNK_FIELDS)]
    )
    return documents.mapInArrow(chunk_partition, schema)


def _encode_segments(
    segments: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> pa.Array:
    """Return each segment's token ids, batching adjacent independent segments into one call."""
    data, offsets = to_byte_buffer(segments)
    split_offsets = np.union1d(
        offsets[~find_segment_boundaries(data)[offsets]], offsets[::_SEGMENTS_PER_CALL]
    )
    texts = (
        data[start:end].tobytes().decode() for start, end in pairwise(split_offsets)
    )
    encodings = (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)
    ids = np.fromiter(chain.from_iterable(encodings), ID_TYPE)
    return to_binary_array(
        ids, np.searchsorted(run_offsets(token_bytes[ids]), offsets) * ID_TYPE.itemsize
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(doc_lengths // -capacity)
    doc_indices = run_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, run_offsets(lengths) * ID_TYPE.itemsize).cast(
                "binary"
            ),
        }
    )
