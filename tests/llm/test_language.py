import random
from collections import Counter

import numpy as np
import pytest

from riskframes.llm import language
from riskframes.llm.language import fit_language_model, identify_languages
from riskframes.llm.queries import document_languages
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" bab"]
# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"xx": ["ab", "cd", "éf"], "yy": ["ba", "dc", "fé"]}


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def generate_sentence(lang, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(6))


def test_lattice_sums_over_all_segmentations():
    words = [b"ababa ", b"babab ", b"b "]
    word_counts = np.array([1, 3, 2])
    weights = np.random.default_rng(0).random(len(PIECES))
    data, offsets, _ = language._split_into_segments(words)
    lattice = language._Lattice(data, offsets, language._build_trie(PIECES))

    totals, expected_counts = [], Counter()
    for word, count in zip(words, word_counts):
        segmentations = list(enumerate_segmentations(b" " + word.strip()))
        totals.append(
            sum(weights[segmentation].prod() for segmentation in segmentations)
        )
        for segmentation in segmentations:
            for piece_id in segmentation:
                expected_counts[piece_id] += (
                    count * weights[segmentation].prod() / totals[-1]
                )
    assert lattice.forward(weights)[lattice.lasts] == pytest.approx(totals)
    assert lattice.expected_uses(weights, word_counts) == pytest.approx(
        [expected_counts[n] for n in range(len(PIECES))]
    )


def test_handles_unseen_and_edge_case_texts(spark):
    rows = [
        (generate_sentence(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ] + [(None, "xx"), ("zz", None)]
    pieces = [
        syllable.encode() for syllables in SYLLABLES.values() for syllable in syllables
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), pieces
    )
    yy_with_xx_prefix = generate_sentence("xx", 1) * 50 + " " + "dcfé" * 50_000
    texts = [
        generate_sentence("xx", 99),
        generate_sentence("yy", 99),
        yy_with_xx_prefix,
        "12 + 3",
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_by_key(
        identify_languages(
            with_clashing_columns(make_documents_df(spark, texts)), model
        )
    )

    assert [predictions[n].lang_pred for n in range(7)] == [
        "xx",
        "yy",
        "yy",
        "und",
        "und",
        "und",
        "und",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions.values()
    )


def test_handles_tied_scores_and_empty_training_data(spark):
    train_df = spark.createDataFrame(
        [("ab", "yy"), ("ab", "xx")], "text string, lang string"
    )
    docs_df = make_documents_df(spark, ["ab", "ab"], ids=[None, None])
    assert (
        collect_sorted_tuples(
            identify_languages(docs_df, fit_language_model(train_df, PIECES)),
            "lang_pred",
            "score",
        )
        == [("xx", 0.5)] * 2
    )
    assert (
        collect_sorted_tuples(
            identify_languages(docs_df, fit_language_model(train_df.limit(0), PIECES)),
            "lang_pred",
        )
        == [("und",)] * 2
    )


def test_holdout_accuracy(spark, sample_dir):
    labeled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    pairs = collect_sorted_tuples(
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labeled_df, "doc_id"),
        "lang",
        "lang_pred",
    )
    assert np.mean([lang == predicted for lang, predicted in pairs]) > 0.98
