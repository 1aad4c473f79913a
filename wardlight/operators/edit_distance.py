"""An exact similarity join for small edit distances that compares only candidate pairs.

Given d + 1 non-overlapping n-grams of a text, d edits leave at least one intact and near its
original position. This holds for any such set, so each text uses the n-grams that are rarest on the
other side of the join. A substring shared by all texts, such as a common suffix, is then never used
as a join key (Qin et al., "Efficient Exact Edit Similarity Query Processing with the Asymmetric
Signature Scheme", 2011).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, inline, levenshtein, xxhash64

from wardlight.sources.scratch import stage

_NGRAM_SIZES = (1, 2, 3, 5)


def find_fuzzy_matches(
    left: DataFrame,
    right: DataFrame,
    blocking_cols: Sequence[str],
    max_distance: int,
    tile_size: int = 1000,
) -> DataFrame:
    """Return distinct (`left_text`, `right_text`) pairs in each block within `max_distance` edits.

    Both DataFrames must have `blocking_cols` and `text`. The result includes the edit `distance`.
    """
    return (
        generate_candidate_pairs(left, right, blocking_cols, max_distance, tile_size)
        .withColumn("distance", levenshtein("left_text", "right_text", max_distance))
        .filter(f"distance BETWEEN 0 AND {max_distance}")
        .distinct()
    )


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    blocking_cols: Sequence[str],
    max_distance: int,
    tile_size: int = 1000,
) -> DataFrame:
    """Generate candidate pairs for `find_fuzzy_matches`, one row per shared signature n-gram.

    Frequent n-grams are salted into tiles of about `tile_size` rows, which run as separate tasks.

    Every join is a sort-merge join. Spark estimates a text's n-grams to be no larger than the text,
    although they explode to over a hundred rows, and would otherwise collect them on the driver
    for a broadcast join.
    """
    right_ngrams = _extract_ngrams(right, blocking_cols, max_distance)
    ngram_counts = stage(right_ngrams.groupBy("gram").count()).hint("merge")
    num_tiles = f"ceil(count / {tile_size})"
    salted_right = right_ngrams.join(ngram_counts, "gram").selectExpr(
        *blocking_cols,
        "gram",
        f"pmod(xxhash64(text), {num_tiles}) AS tile",
        "text AS right_text",
    )
    replicated_left = _select_rarest_ngrams(
        _extract_ngrams(left, blocking_cols, max_distance),
        ngram_counts,
        blocking_cols,
        max_distance,
    ).selectExpr(
        *blocking_cols,
        "gram",
        f"explode(sequence(0, {num_tiles} - 1)) AS tile",
        "text AS left_text",
    )
    pairs = replicated_left.join(
        salted_right.hint("merge"), [*blocking_cols, "gram", "tile"]
    )
    return pairs.select(*blocking_cols, "left_text", "right_text")


def _extract_ngrams(
    texts: DataFrame, blocking_cols: Sequence[str], max_distance: int
) -> DataFrame:
    """Return the `size`, `start` and hash (`gram`) of every n-gram in each distinct text.

    Texts are padded at both ends, which preserves distances and gives short texts enough n-grams.
    """
    # Fix the partition count, or Spark would coalesce partitions by their size before the explode.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    padding = f"repeat(char(0), {max_distance // 2 + 1})"
    return (
        texts.select(*blocking_cols, "text")
        .repartition(num_partitions, *blocking_cols, "text")
        .distinct()
        .selectExpr("*", f"concat({padding}, text, {padding}) AS padded")
        .selectExpr("*", f"explode(array{_NGRAM_SIZES}) AS size")
        .filter("size <= length(padded)")
        .selectExpr("*", "explode(sequence(1, length(padded) - size + 1)) AS start")
        .withColumn(
            "gram", xxhash64(*blocking_cols, expr("substr(padded, start, size)"))
        )
    )


def _select_rarest_ngrams(
    ngrams: DataFrame,
    ngram_counts: DataFrame,
    blocking_cols: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Select each text's `max_distance` + 1 n-grams with the lowest total frequency.

    Each candidate set holds non-overlapping n-grams of the same size and alignment. Selected
    n-grams that are absent from `ngram_counts` are dropped from the result.
    """
    rarest_ngrams = f"slice(sort_array(collect_list((nvl(count, 0) AS count, gram))), 1, {max_distance + 1})"
    total_frequency = "aggregate(pieces, 0L, (total, piece) -> total + piece.count)"
    return (
        ngrams.join(ngram_counts, "gram", "left")
        .groupBy(*blocking_cols, "text", "size", expr("start % size"))
        .agg(expr(f"{rarest_ngrams} AS pieces"))
        .filter(f"size(pieces) > {max_distance}")
        .groupBy(*blocking_cols, "text")
        .agg(expr(f"min_by(pieces, ({total_frequency}, pieces)) AS pieces"))
        .select(*blocking_cols, "text", inline(array_distinct("pieces")))
        .filter("count > 0")
    )
