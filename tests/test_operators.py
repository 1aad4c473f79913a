"""Tests that compare the generic operators with brute-force results on multi-partition data."""

import math
import random
import statistics
import string
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, pairwise, product

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.factories import make_df
from tests.support import final_plan, sorted_rows
from wardlight.operators import neighbours, ordering
from wardlight.operators.clustering import assign_clusters, fit_centroids
from wardlight.operators.components import connected_components
from wardlight.operators.dedup import deduplicate_by_key
from wardlight.operators.edit_distance import (
    generate_candidate_pairs,
    find_fuzzy_matches,
)
from wardlight.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    tiled_cross_join,
    salted_join,
)
from wardlight.operators.neighbours import find_nearest_neighbours
from wardlight.operators.pairs import compute_pair_correlations, sum_pair_products
from wardlight.operators.rules import filter_invalid_rows, filter_valid_rows
from wardlight.operators.sampling import held_out, stratified_sample
from wardlight.session import temporary_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide cross-partition bugs on small inputs."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def test_deduplicate_by_key_treats_null_keys_as_equal(spark):
    df = make_df(
        spark, [(None, 2), ("a", 9), (None, 1), ("a", 3)], "key string, line int"
    )
    assert sorted_rows(deduplicate_by_key(df.repartition(4), ["key"], ["line"])) == [
        (None, 1),
        ("a", 3),
    ]


def test_row_is_valid_when_rule_evaluates_to_null(spark):
    df = make_df(spark, [(None,), (1,), (-2,), (-3,)], "n int")
    rules = {"negative": expr("n < 0"), "below_two": expr("n < -2")}
    assert sorted_rows(filter_valid_rows(df, rules)) == [(None,), (1,)]
    assert sorted_rows(filter_invalid_rows(df, rules, "why")) == [
        (-3, ["negative", "below_two"]),
        (-2, ["negative"]),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, chance, partitions
):
    keys = chance.sample(range(10**6), 500)
    df = make_df(spark, [(key,) for key in [*keys, None]], "key int").repartition(
        partitions
    )
    numbered_df = ordering.with_row_number(df, ["key"], "id")
    assert sorted_rows(numbered_df) == list(enumerate([None, *sorted(keys)], start=1))


def test_rank_counts_are_exact_when_groups_and_ties_span_partitions(spark, chance):
    rows = [
        (
            key,
            chance.choice(["hot", "hot", "cold", None]),
            chance.choice([7, chance.randrange(40)]),
        )
        for key in range(400)
    ] + [(400, "alone", 1)]
    ranked_df = ordering.with_rank_counts(
        make_df(spark, rows, "key int, g string, v int"), ["g"], "v", "key"
    )
    expected = []
    for key, group, value in rows:
        peers = [other for _, g, other in rows if g == group]
        expected.append(
            (
                key,
                sum(v < value for v in peers),
                sum(v > value for v in peers),
                len(peers),
            )
        )
    assert sorted_rows(ranked_df, "key", "below", "above", "total") == expected


def test_lag_crosses_partition_boundaries(spark, chance):
    rows = [(key, chance.choice(["hot", "hot", "hot", None])) for key in range(300)]
    lagged_df = ordering.with_lag(
        make_df(spark, rows, "key int, g string"), ["g"], ["key"], col("key"), "before"
    )
    expected = [
        (key, max((k for k, g in rows[:key] if g == group), default=None))
        for key, group in rows
    ]
    assert sorted_rows(lagged_df, "key", "before") == expected


@pytest.mark.parametrize("limit", [200, 10**6])
def test_tiled_cross_join_emits_each_pair_once_and_broadcasts_only_within_limit(
    spark, limit
):
    with temporary_settings(spark, _broadcast_limit(limit)):
        joined_df = tiled_cross_join(
            spark.range(5), spark.range(30).toDF("member"), "id"
        )
        assert ("Broadcast" in final_plan(joined_df)) == (limit > 200)
        assert sorted_rows(joined_df) == list(product(range(5), range(30)))


def test_row_numbering_does_not_broadcast_above_limit(spark):
    with temporary_settings(spark, _broadcast_limit(0)):
        numbered_df = ordering.with_row_number(spark.range(50), [desc("id")], "n")
        assert "Broadcast" not in final_plan(numbered_df)
        assert sorted_rows(numbered_df) == [(n, 50 - n) for n in range(1, 51)]


def _broadcast_limit(size: int) -> dict[str, str]:
    return {
        BROADCAST_LIMIT_SETTING: str(size),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS key")
    lookup_df = spark.range(2950).selectExpr("id AS key", "-id AS value")
    with temporary_settings(spark, _broadcast_limit(0)):
        joined_df = salted_join(skewed_df, lookup_df, "key", "left")
        rows = sorted_rows(joined_df.select("id", "value", spark_partition_id()))
    assert [value for _, value, _ in rows] == [0] * 2900 + [
        *range(-2900, -2950, -1)
    ] + [None] * 50
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 1000


def test_pair_statistics_match_brute_force(spark, chance):
    items = ["a", "B", "é", "\N{HOSPITAL}", "\N{REPLACEMENT CHARACTER}", ""]
    vectors = [
        {
            item: float(chance.randint(-9, 9))
            for item in chance.sample(items, chance.randint(1, 5))
        }
        for _ in range(80)
    ]
    vectors += [
        {"a": 1e9},
        *({"a": float(n), "constant": 0.1, "far": 1e6 - n} for n in range(20)),
    ]
    points_by_pair = defaultdict(list)
    for values in vectors:
        for a, b in combinations_with_replacement(sorted(values), 2):
            points_by_pair[a, b].append((values[a], values[b]))
    products, correlations = [], []
    for pair, points in sorted(points_by_pair.items()):
        xs, ys = zip(*points)
        pearson = None if "constant" in pair else statistics.correlation(xs, ys)
        products.append(
            (*pair, len(points), pytest.approx(math.sumprod(xs, ys), 1e-12, 1e-9))
        )
        correlations.append((*pair, len(points), pytest.approx(pearson, abs=1e-9)))

    rows = [
        (n, item, value)
        for n, values in enumerate(vectors)
        for item, value in values.items()
    ]
    values = make_df(spark, rows, "owner int, item string, value double")
    assert sorted_rows(sum_pair_products(values, "owner", "item", "value")) == products
    assert (
        sorted_rows(compute_pair_correlations(values, "owner", "item", "value"))
        == correlations
    )


@pytest.mark.parametrize("edges_at_once", [40, 10**6])
def test_connected_components_handles_long_chains_cycles_and_stars(
    spark, chance, edges_at_once
):
    nodes = [f"n{number:04}" for number in chance.sample(range(10**4), 900)]
    chain = nodes[:400]
    cycle = nodes[400:450]
    star = nodes[450:700]
    sorted_chain = sorted(nodes[700:])
    edges = [
        *pairwise(chain),
        *pairwise(cycle + cycle[:1]),
        *pairwise(sorted_chain),
        ("solo", "solo"),
    ]
    edges += [(max(star), node) for node in star] * 2
    chance.shuffle(edges)
    edges_df = make_df(spark, edges, "a string, b string").repartition(8)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        result_df = connected_components(edges_df, edges_at_once)
    components = (chain, cycle, star, sorted_chain)
    assert sorted_rows(result_df) == sorted(
        (n, min(component))
        for component in components
        for n in component
        if n != min(component)
    )


def _edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, chance, limit):
    def generate_rows() -> list[tuple]:
        words = (
            "".join(chance.choices("abé\N{HOSPITAL}", k=chance.randrange(12)))
            for _ in range(250)
        )
        return [(chance.randrange(2), word) for word in words]

    left, right = generate_rows(), generate_rows()
    input_dfs = (
        make_df(spark, rows, "block int, text string") for rows in (left, right)
    )
    distances = {
        (p, a, b, _edit_distance(a, b)) for p, a in left for q, b in right if p == q
    }
    expected = sorted(pair for pair in distances if pair[3] <= limit)
    assert (
        sorted_rows(find_fuzzy_matches(*input_dfs, ["block"], limit, tile_size=5))
        == expected
    )


def test_candidate_pairs_are_pruned_for_names_with_common_suffix(spark, chance):
    def generate_rows() -> list[tuple]:
        towns = (
            "".join(chance.choices(string.ascii_lowercase, k=9)) for _ in range(4000)
        )
        return [("75001", f"{town} general hospital") for town in towns]

    input_dfs = (
        make_df(spark, generate_rows(), "zip string, text string") for _ in range(2)
    )
    assert generate_candidate_pairs(*input_dfs, ["zip"], 3).count() < 4000**2 / 20


def test_fuzzy_matching_does_not_broadcast_text_segments(spark):
    rows = [(f"{number:05}", "riverside general hospital") for number in range(20)]
    input_dfs = (make_df(spark, rows, "zip string, text string") for _ in range(2))
    matches_df = find_fuzzy_matches(*input_dfs, ["zip"], 3)
    assert "Broadcast" not in final_plan(matches_df)
    assert matches_df.count() == len(rows)


@pytest.mark.parametrize("size", [0, 1, 4, 700])
def test_nearest_neighbours_match_brute_force(spark, chance, size, monkeypatch):
    def make_point(index: int) -> list[float]:
        if index % 3 == 0:
            return [0.5, 0.5, 0.5]
        return [
            float(chance.randint(-9, 9) * (50 if index % 41 == 0 else 1))
            for _ in range(3)
        ]

    points = {f"p{index:03}": make_point(index) for index in range(size)}
    expected = []
    for key, query in points.items():
        sq_dists = {
            k: sum((a - b) ** 2 for a, b in zip(query, point))
            for k, point in points.items()
        }
        nearest = sorted(
            (math.sqrt(sq_dist), k) for k, sq_dist in sq_dists.items() if k != key
        )[:5]
        expected += [
            (key, rank, k, distance)
            for rank, (distance, k) in enumerate(nearest, start=1)
        ]
    points_df = make_df(spark, list(points.items()), "id string, point array<double>")
    for box_size in (4, 200):
        assert sorted_rows(find_nearest_neighbours(points_df, 5, box_size)) == expected
    # A sample this small produces oversized boxes, which are then split into tiles.
    monkeypatch.setattr(neighbours, "_MAX_SAMPLES", 50)
    assert sorted_rows(find_nearest_neighbours(points_df, 5, 40)) == expected


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5, 6])
def test_no_cluster_is_empty(spark, distinct_points):
    rows = [
        ([0.1 * n, 0.3],)
        for n in range(distinct_points)
        for _ in range(1 if n else 300)
    ]
    points_df = make_df(spark, rows, "point array<double>")
    clusters_df = (
        assign_clusters(points_df, fit_centroids(points_df, 5, seed=0))
        .select("cluster")
        .distinct()
    )
    assert sorted_rows(clusters_df) == [
        (cluster,) for cluster in range(min(distinct_points, 5))
    ]


def test_stratified_sample_has_exact_size_and_is_deterministic_and_uniform(spark):
    df = spark.range(8003).selectExpr("id div 40 AS g", "id % 40 AS line")
    sample = sorted_rows(stratified_sample(df, ["g"], ["line"], 10, seed=1))
    assert Counter((g, size) for g, _, size in sample) == {
        (g, 40): 10 for g in range(200)
    } | {(200, 3): 3}
    assert all(
        25 < count < 75 for count in Counter(line for _, line, _ in sample).values()
    )
    assert (
        sorted_rows(stratified_sample(df.repartition(5), ["g"], ["line"], 10, seed=1))
        == sample
    )
    assert sorted_rows(stratified_sample(df, ["g"], ["line"], 10, seed=2)) != sample


@pytest.mark.parametrize("seed", range(3))
def test_holdout_fraction_is_within_tolerance_for_small_inputs(spark, seed):
    df = spark.range(200)
    assert 38 <= df.filter(held_out(df, ["id"], 0.2, seed)).count() <= 42
