import numpy as np
import pytest

from riskframes.llm import vamana
from riskframes.llm.neighbours import build_index, exact_search, compute_recall, search
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def generate_vectors(distribution, num_vectors=3_000, dimensions=32):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((num_vectors, dimensions))
    if distribution == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (num_vectors, 1))
    if distribution == "clusters":
        vectors = vectors[rng.integers(0, 40, num_vectors)] + 0.1 * vectors
    if distribution == "noisy copies of one":
        vectors[::3] = vectors[1] + 0.01 * vectors[::3]
    return vectors


@pytest.mark.parametrize(
    "shape", ["even", "uneven lengths", "clusters", "noisy copies of one"]
)
def test_beam_search_recall_is_at_least_90_percent(shape):
    vectors = generate_vectors(shape)
    edges = vamana.build_graph(vamana.project_to_sphere(vectors), 32, 64, 1.2)
    queries = vectors[-100:]
    beams = vamana.beam_search(
        vectors.astype(np.float32), edges, queries.astype(np.float32), 128
    )
    exact_neighbours = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected_ids, beam)
                for expected_ids, beam in zip(exact_neighbours, beams)
            ]
        )
        >= 0.9
    )


def test_robust_prune_ranks_occluded_candidates_last():
    angles = np.radians([0, 10, 20, -30, 90])
    points = np.column_stack((np.cos(angles), np.sin(angles))).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[0, 1, 1, 2, 3, 4]])
    assert vamana.robust_prune(points, node, candidates, 5, 1.0).tolist() == [
        [1, 3, 2, 4, 0]
    ]
    assert vamana.robust_prune(points, node, candidates, 5, 1.3).tolist() == [
        [1, 3, 4, 2, 0]
    ]


def test_sharded_search_with_query_blocks_matches_brute_force(spark):
    vectors = generate_vectors("even", 900)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(vectors_df, rows_per_shard=300)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = exact_search(index, queries_df, k=5, queries_per_block=20)

    expected = []
    for query_id in range(0, 900, 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k_ids = sorted(
            (n for n in range(900) if n != query_id), key=lambda n: (-scores[n], n)
        )[:5]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, 1)
        ]
    assert collect_sorted_tuples(exact_df) == expected
    assert (
        compute_recall(search(index, queries_df, k=5, queries_per_block=20), exact_df)
        >= 0.98
    )


def test_search_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 5.0]),
        (4, [1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    )
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id not in (2, 3)")
    )
    assert collect_sorted_tuples(neighbours_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]
    assert search(build_index(vectors_df.limit(0)), vectors_df).collect() == []


def test_search_handles_empty_shards_and_blocks_caused_by_duplicates(spark):
    vectors_df = spark.createDataFrame(
        [(0, [1.0, 0.0])] * 30 + [(1, [2.0, 1.0])], SCHEMA
    )
    neighbours_df = search(
        build_index(vectors_df, rows_per_shard=4), vectors_df, queries_per_block=4
    )
    assert collect_sorted_tuples(neighbours_df) == [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]


def test_top_k_results_are_deduplicated_by_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        *((1, [9.0, float(n)]) for n in range(10)),
        *((n, [1 / n, 1.0]) for n in range(2, 8)),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    index = build_index(vectors_df)
    for search_fn in (search, exact_search):
        neighbours_df = search_fn(index, vectors_df.filter("vec_id = 0"), k=3)
        assert collect_sorted_tuples(neighbours_df, "rank", "vec_id", "score") == [
            (1, 1, 9.0),
            (2, 2, 1 / 2),
            (3, 3, 1 / 3),
        ]
