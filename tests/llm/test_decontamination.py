import re

import numpy as np
import pyarrow as pa
import pytest

from riskframes.llm import decontamination
from riskframes.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from riskframes.llm.words import TokenizedTexts
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)

QUESTION = generate_words(1, 25)
OTHER = generate_words(2, 14)
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (10, " ".join(QUESTION[12:] + OTHER)),
    (2, "Short, É!"),
    (None, "no id here"),
    (3, None),
    (4, "?!"),
]


@pytest.fixture
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize_words(item_text)
    ):
        ngram_size = min(10, len(item_words))
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 100])
def test_matches_brute_force_with_single_or_multiple_passes(
    spark, items, bytes_per_pass
):
    texts = [
        " ".join(generate_words(3, 20_000) + QUESTION + OTHER),
        ",\n".join(QUESTION[3:13]).upper(),
        " ".join(QUESTION[3:12]),
        " ".join(QUESTION[12:20]),
        "a SHORT-É b short é, no id here",
        "short",
        "É",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = collect_by_key(
        mark_contamination(
            make_documents_df(spark, texts, partitions=1),
            items,
            bytes_per_pass=bytes_per_pass,
        )
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids) for _, row in sorted(rows_by_id.items())
    ] == [*map(brute_force, texts)]
    assert rows_by_id[4].hit_spans == [[1, 3], [6, 9]]


def test_removes_spans_or_documents_and_keeps_other_columns(spark, items):
    texts = ["Before. Short É. After", "clean", "clean", None]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, ids=[1, 2, 2, None])
    ).selectExpr("*", "7L as n_chars")
    redacted_df = remove_contaminated_spans(docs_df, items, bytes_per_pass=200)
    filtered_df = drop_contaminated(docs_df, items)
    assert redacted_df.dtypes == filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(redacted_df, "text", "n_chars") == [
        (None, 7),
        ("Before. After", 13),
        ("clean", 5),
        ("clean", 5),
    ]
    assert collect_sorted_tuples(filtered_df, "doc_id", "n_words") == [
        (None, "mine"),
        (2, "mine"),
        (2, "mine"),
    ]


def test_empty_tables(spark, items):
    assert drop_contaminated(make_documents_df(spark, []), items).collect() == []
    assert (
        drop_contaminated(make_documents_df(spark, [QUESTION]), items.limit(0)).count()
        == 1
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "fold_windows",
        lambda values, width: np.zeros(len(values), np.uint64),
    )
    index = decontamination._build_ngram_index(
        pa.table({"item_id": [1, 2], "text": ["a b", "c d"]}), 10
    )
    starts, _ = decontamination._find_ngram_matches(
        TokenizedTexts([b"a c d b"]), np.zeros(3, np.uint64), 2, index
    )
    assert starts.tolist() == [1]
