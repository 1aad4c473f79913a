"""SimHash near-duplicate detection: texts that share most shingles have similar fingerprints.

Fingerprints are deduplicated before the search, so a group of exact duplicates costs one entry.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from wardlight.llm.arrays import (
    to_byte_buffer,
    chunks,
    run_offsets,
    run_ids,
    concat_ranges,
    split_words,
)
from wardlight.llm.gray_index import link_fingerprints
from wardlight.operators.components import connected_components
from wardlight.operators.joins import salted_join
from wardlight.sources.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long.

    Each bit is set if it is set in more than half of the shingle hashes. Shingles are word n-grams,
    ASCII-lowercased, joined by spaces and hashed with XXH64. Repeated shingles count each time.
    A text shorter than `shingle_words` is one shingle; a null text or one without words gives zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        result = np.zeros(len(texts), np.int64)
        for chunk in chunks(texts):
            result[chunk] = _majority_bits(*_hash_shingles(texts[chunk], shingle_words))
        return pa.array(result)

    return simhash(text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every (`doc_id`, `text`) row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in the connected component. Duplicate rows are preserved.
    A row with a null id is linked like any other, but never supplies the `component_id`.
    Other columns are ignored.
    """
    fingerprints = stage(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    members = _find_components(fingerprints, col("doc_id"), max_distance)
    component_ids = members.groupBy("root").agg(F.min("least").alias("component_id"))
    assignments = salted_join(
        members.select("fingerprint", "root"), component_ids, "root"
    ).drop("root")
    return salted_join(fingerprints, assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `group_near_duplicates`.

    The row with the smallest `doc_id` is kept, with null ids ordered last. Null and empty texts
    are treated as duplicates of each other.
    """
    # Materialise the rows so that a task retry cannot assign them different ids.
    staged = stage(
        documents.select(
            struct("*").alias("row"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        ).withColumn("serial", monotonically_increasing_id())
    )
    sort_key = expr(
        "struct(row.doc_id IS NULL AS unnamed, row.doc_id, fingerprint, serial)"
    )
    members = _find_components(staged, sort_key, max_distance)
    retained_row_ids = members.groupBy("root").agg(
        F.min("least")["serial"].alias("serial")
    )
    return staged.join(retained_row_ids, "serial", "left_semi").select("row.*")


def _find_components(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint`, its minimum sort key (`least`) and component `root`."""
    unique_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    # Materialise the edges, or the search and the graph contraction would each hold a Python worker.
    edges = stage(link_fingerprints(unique_fingerprints, max_distance))
    roots = connected_components(edges).toDF("fingerprint", "root")
    return unique_fingerprints.join(roots, "fingerprint", "left").selectExpr(
        "fingerprint", "least", "nvl(root, fingerprint) AS root"
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order and the number of shingles per text."""
    words, text_indices = split_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word = concat_ranges(run_offsets(word_counts)[:-1], shingle_counts)

    # Prefix every word with a space so that each shingle is a contiguous slice of one buffer.
    data, offsets = to_byte_buffer(pc.binary_replace_slice(words, 0, 0, " "))
    starts = offsets[first_word] + 1
    ends = offsets[first_word + widths.repeat(shingle_counts)]
    buffer = data.tobytes()
    shingles = [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    return np.fromiter(hashes, "<u8", len(shingles)), shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using one histogram per byte position."""
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bin_offsets = 256 * run_ids(counts)
    result = np.empty((len(counts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        votes = (
            np.bincount(bin_offsets + values, minlength=256 * len(counts)).reshape(
                -1, 256
            )
            @ bit_table
        )
        result[:, byte_index] = np.packbits(2 * votes > counts[:, None])
    return result.view("<i8").ravel()
