"""Tokenise a corpus by encoding only its distinct segments, since most words repeat frequently.

This is exact for tokenizers that split by `SPLIT_PATTERN` and encode each match independently:
segment boundaries never fall inside a match, and the pattern has no lookbehind.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.arrays import to_binary_array, to_byte_buffer, distinct, index_in

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


def find_segment_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets in UTF-8 text that are segment boundaries.

    A segment ends before a space or line feed that is not preceded by whitespace, and before a
    comma or full stop that is preceded by a-z.
    """
    candidates = np.flatnonzero(data[1:] <= ord(".")) + 1
    byte = data[candidates]
    prev = data[candidates - 1]
    prev2 = data[candidates - 2]
    after_non_space = (prev > ord(" ")) & (
        (prev < 0x80) | ~_is_one_of(prev2, _MULTIBYTE_SPACE_BYTES)
    )
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (after_non_space & _is_one_of(byte, b" \n")) | (
        after_letter & _is_one_of(byte, b",.")
    )
    return is_boundary


def split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat, ordered array of all segments and each text's offset into it."""
    data, offsets = to_byte_buffer(texts.fill_null(""))
    is_boundary = find_segment_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def _is_one_of(values: np.ndarray, choices: bytes) -> np.ndarray:
    return np.logical_or.reduce([values == choice for choice in choices])


class SegmentEncoder:
    """A caching text encoder that wraps a function for encoding sorted, distinct segments.

    The cache is bounded. It fills with the first segments seen, which include the frequent ones.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], cache_bytes: int = 24 << 20
    ):
        self._encode = encode
        self._memory_bytes = cache_bytes
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids in order and each text's offset. Null texts are treated as empty."""
        segments, segment_offsets = split_into_segments(texts)
        unique_segments, codes = distinct(segments)
        cache_indices = index_in(unique_segments, self._known).copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_misses = cache_misses[
            pc.sort_indices(unique_segments.take(cache_misses)).to_numpy()
        ]
        new_segments = unique_segments.take(cache_misses)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(new_segments))
        token_ids = pa.concat_arrays([self._known_ids, self._encode(new_segments)])
        if self._known.nbytes + self._known_ids.nbytes < self._memory_bytes:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_segments]),
                token_ids,
            )
        data, offsets = to_byte_buffer(token_ids.take(cache_indices[codes]))
        return data.view(ID_TYPE), offsets[segment_offsets] // ID_TYPE.itemsize
