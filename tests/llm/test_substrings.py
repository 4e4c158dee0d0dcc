from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframes.llm import substrings
from riskframes.llm.substrings import remove_repeats
from riskframes.llm.words import TokenizedTexts
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)


def deduplicate_substrings_brute_force(texts, width):
    tokenized = [(text or "").encode().split() for text in texts]
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows):
        removed_indices = {
            i + j
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for j in range(width)
        }
        yield len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def make_edge_case_corpus():
    passage = generate_words(1, 60)
    line = generate_words(2, 12)
    texts = [
        generate_words(10 + n, n % 40)
        + passage[n % 7 :]
        + generate_words(500 + n, n % 9)
        for n in range(90)
    ]
    texts += [
        generate_words(1000 + n, 40) + line + generate_words(2000 + n, 40)
        for n in range(60)
    ]
    texts += [
        generate_words(3, 600, vocabulary=2),
        ["tick", "tock"] * 300,
        generate_words(4, 50) * 2,
        generate_words(5, 30_000),
    ]
    texts += [
        generate_words(6, 34),
        generate_words(6, 34),
        generate_words(7, 35),
        generate_words(7, 35),
    ]
    # Text 95 has minimisers that are hot keys in its task; add its only match in a different task.
    texts += [texts[95][25:70]]
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "width, layout",
    [(35, {}), (35, {"strings_per_sort": 5}), (9, {"minimiser_words": 2}), (1, {})],
)
def test_matches_brute_force_regardless_of_partitioning(spark, width, layout):
    texts = make_edge_case_corpus()
    rows = collect_by_key(
        remove_repeats(make_documents_df(spark, texts, partitions=4), width, **layout)
    )
    actual = [
        (row.n_words, row.n_removed, row.kept_text.encode().split())
        for _, row in sorted(rows.items())
    ]
    assert actual == list(deduplicate_substrings_brute_force(texts, width))


def test_preserves_whitespace_extra_columns_and_null_or_duplicate_ids(spark):
    texts = ["A\tb c d\n\nE", "x b c d", "p q r", "p q r", "s t u v", "w\n y  z"]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, ids=[1, None, 2, 2, 2, None])
    )
    cleaned_df = remove_repeats(docs_df, width=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed", "kept_text"]
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "kept_text", "n_words", "spans"
    ) == [
        (None, "w\n y  z", 3, "mine"),
        (None, "x ", 4, "mine"),
        (1, "A\tE", 5, "mine"),
        (2, "", 3, "mine"),
        (2, "", 3, "mine"),
        (2, "s t u v", 4, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_duplicates_emit_two_super_kmers_per_minimiser_with_one_unsalted():
    batch = pa.record_batch(
        {
            "doc_id": range(500),
            "text_hash": [0] * 500,
            "text": [" ".join(generate_words(1, 200))] * 500,
        }
    )
    (super_kmers,) = substrings._generate_super_kmer_batches([batch], 35, 4, b"")
    num_minimisers = len(super_kmers["minimiser"].unique())
    assert len(super_kmers) - super_kmers["packed"].null_count == 2 * num_minimisers
    assert super_kmers["salt"].to_pylist().count(0) == num_minimisers


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        substrings, "fold_windows", lambda values, width: np.zeros(len(values))
    )
    words = TokenizedTexts([b"a b c a b"])
    is_duplicate, is_first = substrings._flag_duplicate_windows(
        words, words.window_starts(2), 2
    )
    assert (is_duplicate.tolist(), is_first.tolist()) == (
        [True, False, False, True],
        [True, True, True, False],
    )


def test_distinguishes_null_id_texts_despite_32_bit_hash_collision(spark):
    duplicate = "entry 117421 of 821947"
    unique = "entry 5527 of 38689"
    docs_df = make_documents_df(
        spark, [duplicate, unique, duplicate], ids=[None, None, 1]
    )
    assert docs_df.select(F.hash("text")).distinct().count() == 1
    assert collect_sorted_tuples(
        remove_repeats(docs_df, width=4), "text", "n_removed"
    ) == [(duplicate, 4), (duplicate, 4), (unique, 0)]
