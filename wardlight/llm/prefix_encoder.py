"""Byte pair encoding (BPE) using dynamic programming over prefixes instead of iterative merging.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix therefore has exactly one
valid last token: the one that forms a valid pair with the last token of the preceding prefix. The
prefix table stores these last tokens and so represents the encodings of all prefixes. Appending
bytes only adds entries, and an edit only changes the entries of the affected words.
"""

import base64
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import regex
import tiktoken

from wardlight.llm.segments import SPLIT_PATTERN

# Split pattern matches never cross a boundary from non-whitespace to whitespace.
_BOUNDARY_PATTERN = r"\S\s"
_LONGEST_SHARED = 16


@dataclass(frozen=True)
class MergeVocabulary:
    """BPE tokens ordered by rank, with the merge pair that produces each multi-byte token."""

    tokens: list[bytes]
    halves: list[tuple[int, int] | None]
    # Letters and digits that are too new for tiktoken's Unicode tables. It splits them as symbols.
    unknown_letters: str = ""

    @classmethod
    def from_tiktoken(cls, path: str) -> Self:
        """Load a vocabulary from a tiktoken file of Base64-encoded tokens and their ranks."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls.from_tokens(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
        )

    @classmethod
    def from_tokens(cls, tokens: Sequence[bytes]) -> Self:
        """Build a vocabulary from tokens in rank order.

        The 256 single bytes must come first. Every other token must result from lower-rank merges.
        """
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(ranks.get(bytes([byte]), 256) > 255 for byte in range(256)):
            raise ValueError("The vocabulary must begin with the 256 single bytes")
        merge_pairs = [_find_last_merge(token, ranks) for token in tokens[256:]]
        return cls(
            list(tokens),
            [None] * 256 + merge_pairs,
            _find_letters_unknown_to_tiktoken(),
        )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        merge_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        index = merge_ranks.index(min(merge_ranks))
        if merge_ranks[index] >= token_rank:
            raise ValueError(f"No merges of lower rank lead to the token {token!r}")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _find_letters_unknown_to_tiktoken() -> str:
    pattern = r"[\p{L}\p{N}]{1,64}"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    letters = "".join(regex.findall(pattern, all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        sorted(set(letters) - set(probe.decode(probe.encode_ordinary(letters))))
    )


class PrefixEncoder:
    """Incremental BPE encoder that uses a table of the last token of each byte prefix."""

    def __init__(self, vocabulary: MergeVocabulary):
        self._halves = vocabulary.halves
        self._sizes = [len(token) for token in vocabulary.tokens]
        self._rank = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        self._merged = {pair: rank for rank, pair in enumerate(self._halves) if pair}
        self._endings = {
            token[n:] for token in vocabulary.tokens for n in range(len(token))
        }
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._as_symbols = dict.fromkeys(map(ord, vocabulary.unknown_letters), "#")
        self._may_follow = lru_cache(1 << 18)(self._stay_apart)
        self._latest = b"", []

    def table(self, text: str) -> list[int]:
        """Build the prefix table for `text`, encoding each split pattern match independently."""
        table = []
        for piece in self._pieces(text):
            # An entry depends only on its prefix, so reuse those shared with the previous piece.
            prefix, cached_entries = self._latest
            prefix = prefix[: len(piece)]
            while not piece.startswith(prefix):
                prefix = prefix[: min(len(prefix) - 1, _LONGEST_SHARED)]
            self._latest = piece, self._extend(piece, cached_entries[: len(prefix)])
            table += self._latest[1]
        return table

    def ids(self, table: Sequence[int]) -> list[int]:
        """Return the token ids by backtracking from the end of the prefix table."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= self._sizes[ids[-1]]
        return ids[::-1]

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the prefix table for `text[:start] + replacement + text[end:]`.

        `table` is the prefix table for `text`. Only the words in or adjacent to the edit are split
        again, and entries for the bytes before it are reused.
        """
        before = regex.search(f"(?r){_BOUNDARY_PATTERN}", text, endpos=start)
        after = regex.search(_BOUNDARY_PATTERN, text, pos=end)
        left = before.start() + 1 if before else 0
        right = after.start() + 1 if after else len(text)
        result = table[: len(text[:left].encode())]
        unchanged_bytes = len(text[:start].encode())

        old_ends, old_offset = {}, len(result)
        for piece in self._pieces(text[left:right]):
            old_ends[old_offset] = old_offset + len(piece)
            old_offset += len(piece)
        for piece in self._pieces(text[left:start] + replacement + text[end:right]):
            offset = len(result)
            reusable_entries = table[
                offset : min(
                    old_ends.get(offset, offset), unchanged_bytes, offset + len(piece)
                )
            ]
            result += self._extend(piece, reusable_entries)
        return result + table[old_offset:]

    def _pieces(self, text: str) -> list[bytes]:
        masked = text if text.isascii() else text.translate(self._as_symbols)
        return [
            text[slice(*match.span())].encode()
            for match in self._pattern.finditer(masked)
        ]

    def _extend(self, piece: bytes, table: list[int]) -> list[int]:
        """Extend a partial prefix table in place to cover all of `piece`."""
        suffixes = self._endings
        get_rank = self._rank.get
        is_valid_pair = self._may_follow
        for end in range(len(table) + 1, len(piece) + 1):
            start = end - 1
            while start and piece[start - 1 : end] in suffixes:
                start -= 1
            # Exactly one token ending here is valid. It is usually the longest, so try that first.
            token = get_rank(piece[start:end])
            while token is None or (
                start and not is_valid_pair(table[start - 1], token)
            ):
                start += 1
                token = get_rank(piece[start:end])
            table.append(token)
        return table

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are the BPE encoding of their concatenated bytes.

        Undoes their merges in reverse order, checking at each step that the pair spanning the
        boundary would not have merged first. Rank ties go to the leftmost merge.
        """
        rank_limit = len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
