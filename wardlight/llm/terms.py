"""Term extraction for classifiers: words and their prefixes, so inflected forms share features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.arrays import (
    distinct,
    run_offsets,
    index_in,
    concat_ranges,
    split_words,
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_WORD_END = "$"


class TermCounts(NamedTuple):
    """A sparse document-term count matrix, with its lexicon and each text's word count."""

    lexicon: pa.Array
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    words: np.ndarray


def count_terms(texts: pa.Array, lexicon: pa.Array | None = None) -> TermCounts:
    """Count terms per text, restricted to `lexicon` if given. Entries are sorted by text index."""
    tokens, token_to_text = split_words(texts)
    words, token_to_word = distinct(tokens)
    terms, term_to_word = _extract_terms(words)
    lexicon, term_ids = (
        distinct(terms) if lexicon is None else (lexicon, index_in(terms, lexicon))
    )

    # String processing runs once per distinct word; the results are then mapped back to the tokens.
    term_ids, term_to_word = term_ids[term_ids >= 0], term_to_word[term_ids >= 0]
    terms_per_word = np.bincount(term_to_word, minlength=len(words))
    gather_indices = concat_ranges(
        run_offsets(terms_per_word)[token_to_word], terms_per_word[token_to_word]
    )
    term_ids = term_ids[np.argsort(term_to_word, kind="stable")][gather_indices]
    num_columns = max(len(lexicon), 1)
    text_indices = token_to_text.repeat(terms_per_word[token_to_word])
    flat_indices, counts = np.unique(
        text_indices * num_columns + term_ids, return_counts=True
    )
    word_counts = np.bincount(token_to_text, minlength=len(texts))
    return TermCounts(
        lexicon, *np.divmod(flat_indices, num_columns), counts, word_counts
    )


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms from each word's alphanumeric runs, and each term's source word index."""
    runs = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    flat_runs = runs.flatten()
    word_indices = pc.list_parent_indices(runs).to_numpy()
    lengths = pc.utf8_length(flat_runs).to_numpy()
    full_terms = pc.binary_join_element_wise(
        flat_runs.filter(lengths > 0), _WORD_END, ""
    )
    stems = [
        pc.utf8_slice_codeunits(flat_runs.filter(lengths >= n), 0, n)
        for n in _STEM_LENGTHS
    ]
    source_indices = [word_indices[lengths >= n] for n in (1, *_STEM_LENGTHS)]
    return pa.concat_arrays([full_terms, *stems]), np.concatenate(source_indices)
