import random
from itertools import combinations

import numpy as np
import pytest

from riskframes.llm import hyperminhash
from riskframes.llm.components import connected_components
from riskframes.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)


def cluster_duplicates_brute_force(texts):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def make_edge_case_corpus():
    base_words = generate_words(1, 120)
    shared_prefix = generate_words(2, 80)
    chain_words = generate_words(3, 400)
    # Near-duplicates with one to three words changed, some close to the similarity threshold.
    edit_positions = [random.Random(n).sample(range(120), 1 + n % 3) for n in range(70)]
    texts = [
        [f"x{n}" if i in positions else word for i, word in enumerate(base_words)]
        for n, positions in enumerate(edit_positions)
    ]
    # Heavily overlapping texts: most pairs fall below the threshold, but a few are near-duplicates.
    texts += [shared_prefix + generate_words(100 + n, 10 + n % 9) for n in range(40)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    # Pairs with Jaccard similarity exactly at the threshold (3/4 and 75/100) and just below it.
    texts += [
        generate_words(4, 7),
        generate_words(4, 8),
        generate_words(5, 79),
        generate_words(5, 104),
        generate_words(6, 78),
        generate_words(6, 104),
        generate_words(7, 20_000),
    ]
    random.Random(0).shuffle(texts)
    return [" ".join(words) for words in texts] + [
        "A  b",
        "a\nB",
        "a b c",
        "é",
        "É",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "blocks", [{}, {"sketches_per_block": 6, "shingles_per_block": 900}]
)
def test_matches_brute_force_regardless_of_block_size(spark, blocks):
    texts = make_edge_case_corpus()
    assert collect_sorted_tuples(
        near_duplicate_groups(make_documents_df(spark, texts), **blocks)
    ) == cluster_duplicates_brute_force(texts)


def test_keeps_one_document_per_group_and_preserves_schema(spark):
    texts = [
        generate_words(1, 50),
        generate_words(1, 51),
        generate_words(1, 50),
        "b",
        "a",
        "a",
        None,
        generate_words(1, 50),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, ids=[5, -2, 9, 3, 3, 3, 4, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    base_text, longer_text = map(" ".join, texts[:2])
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, base_text),
        (-2, longer_text),
        (3, "a"),
        (4, None),
    ]


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(1).sample(range(1_000, 1_300), 300)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(300)), (-5, 2**62)]
    components_df = connected_components(
        spark.createDataFrame(edges, "id long, other long"), links_per_task=150
    )
    assert collect_sorted_tuples(components_df.groupBy("component").count()) == [
        (-5, 1),
        (0, 300),
        (1_000, 299),
    ]


def make_sketch_pair(seed, num_shared, num_exclusive):
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + 2 * num_exclusive, np.uint64
    )
    pair_hashes = np.concatenate(
        (hashes[: num_shared + num_exclusive], hashes[num_exclusive:])
    )
    return hyperminhash.build_sketches(
        pair_hashes, np.repeat([0, 1], num_shared + num_exclusive), 2
    )


@pytest.mark.parametrize("shared, private", [(6, 1), (60, 10), (6_000, 1_000)])
def test_pairs_at_threshold_share_lsh_band_and_have_accurate_jaccard_estimates(
    shared, private
):
    probs = hyperminhash.leading_zero_probabilities(np.full(2, shared + private))
    estimates = []
    for seed in range(100):
        registers = make_sketch_pair(seed, shared, private)
        assert np.equal(*hyperminhash.compute_band_keys(registers, 5)).any()
        estimates.extend(
            hyperminhash.estimate_jaccard(
                registers[0], registers[1:], probs[0], probs[1:]
            )
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert min(estimates) > 0.6


def test_jaccard_estimate_corrects_for_random_collisions():
    num_sets, set_size = 600, 2_000
    hashes = np.random.default_rng(0).integers(0, 2**64, num_sets * set_size, np.uint64)
    registers = hyperminhash.build_sketches(
        hashes, np.repeat(np.arange(num_sets), set_size), num_sets
    )
    probs = hyperminhash.leading_zero_probabilities(np.full(num_sets, set_size))
    collision_rate = np.mean(
        [(registers[300:] == sketch).mean() for sketch in registers[:300]]
    )
    estimates = [
        hyperminhash.estimate_jaccard(sketch, registers[300:], probs[0], probs[300:])
        for sketch in registers[:300]
    ]
    assert abs(np.mean(estimates)) < collision_rate / 10
