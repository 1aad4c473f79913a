"""Executor-side NumPy and Arrow helpers for chunking, ragged arrays and word tokenization."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_in_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal keys. Keys must be sorted."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def indices_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Group element indices by position in their run: first elements, second elements, and so on.

    This allows a recurrence along each run to be vectorized across all runs.
    """
    starts = run_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    active_run_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [
        starts[:count] + position for position, count in enumerate(active_run_counts)
    ]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and value offsets for a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunks(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole rows, each about `chunk_size` bytes or list elements, to bound memory."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = run_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_size, prepend=-1)).tolist()
    yield from (
        slice(start, end) for start, end in pairwise([*boundaries, len(values)])
    )
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the size of their `text` column."""
    return (
        batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
    )


def rebatch_by_run(
    batches: Iterable[pa.RecordBatch], start_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run spans batches. `start_col` flags the first row of each run."""
    pending = []
    for batch in batches:
        run_starts = pc.indices_nonzero(batch[start_col])
        if len(run_starts):
            last_start = run_starts[-1].as_py()
            if pending or last_start:
                yield pa.concat_batches([*pending, batch[:last_start]])
            pending, batch = [], batch[last_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return all words in order, along with each word's text index.

    Splits on ASCII whitespace and lowercases only A-Z. Null texts produce no words.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(word_lists)
    text_indices = pc.list_parent_indices(word_lists)
    is_nonempty = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(is_nonempty), text_indices.filter(is_nonempty).to_numpy()


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and each value's index in them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
