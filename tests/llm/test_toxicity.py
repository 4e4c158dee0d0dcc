import numpy as np
import pyarrow as pa
import pytest

from riskframes.llm import toxicity
from riskframes.llm.queries import toxicity_scores
from riskframes.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults.
INSULTS = ["grumblesnork", "flabberwick"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_words(n, 60) + [INSULTS[n % 2]] * 2 * (n % 5 == 0) for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(602)] + [(0, 0), (None, 1), (7, None)]
    docs_df = with_clashing_columns(make_documents_df(spark, [*texts, "", None]))
    return fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), bytes_per_task=120_000
    )


def test_detects_unseen_misspellings_anywhere_in_text(spark, model):
    texts = [
        generate_words(900, 40),
        generate_words(901, 40) + ["Grumblesnorrk!", "flaberwicks", "GRUMBLSNORK"],
        generate_words(902, 20_000) + INSULTS * 400,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_key(
        score_toxicity(with_clashing_columns(make_documents_df(spark, texts)), model)
    )
    assert [rows[n].predicted for n in range(len(texts))] == [0, 1, 1] + [0] * len(
        EDGE_CASE_TEXTS
    )
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert rows[3].score == rows[4].score
    assert model.vectors.shape[1] == 2 * 8


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [INSULTS, "fine", "fine", None], ids=[1, 2, 2, None])
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, model), "doc_id", "score") == [
        (None, "mine"),
        (2, "mine"),
        (2, "mine"),
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents_df(spark, [INSULTS, None])
    assert (
        drop_toxic(
            docs_df,
            fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)),
        ).count()
        == 2
    )


def test_backward_pass_is_transpose_of_mean_pooling():
    bags = toxicity._BagOfNgrams(pa.array(["one two two", None, "three é one"]))
    rng = np.random.default_rng(0)
    bucket_weights = rng.random(toxicity.NUM_BUCKETS)
    text_gradients = rng.random(3)
    assert bags.averages(bucket_weights) @ text_gradients == pytest.approx(
        bags.shares(text_gradients, toxicity.NUM_BUCKETS) @ bucket_weights
    )


def test_holdout_recall_and_false_positive_rate(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    pairs = collect_sorted_tuples(
        toxicity_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id"),
        "toxic",
        "predicted",
    )
    assert np.mean([predicted for toxic, predicted in pairs if toxic]) > 0.85
    assert np.mean([predicted for toxic, predicted in pairs if not toxic]) < 0.03
