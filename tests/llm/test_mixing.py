from collections import Counter

import numpy as np
import pytest

from riskframes.llm import mixing
from riskframes.llm.mixing import mix_sources, plan_mix, compute_source_targets
from riskframes.llm.queries import source_mix
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import with_clashing_columns

SCHEMA = "doc_id long, text string, source string"


def test_excess_is_redistributed_until_all_targets_are_within_cap(spark):
    sizes = [("B", 10), ("a", 70), ("é", 900), ("😀", 0), (None, 20)]
    sources_df = spark.createDataFrame(sizes, "source string, source_size long")
    targets = dict(
        collect_sorted_tuples(
            compute_source_targets(sources_df, (5, 2, 1)), "source", "target"
        )
    )
    assert targets == {"B": 30, "a": 210, "é": 700, "😀": 0, None: 60}

    weights_df = spark.createDataFrame(
        [("é", 3.0), (None, 1.0)], "source string, weight double"
    )
    targets = dict(
        collect_sorted_tuples(
            compute_source_targets(sources_df, weights_df, share=0.1),
            "source",
            "target",
        )
    )
    assert targets == {"B": 0, "a": 0, "é": 75, "😀": 0, None: 25}


@pytest.mark.parametrize("fan_in", [4096, 12])
def test_sources_meet_targets_regardless_of_partitioning(spark, configure, fan_in):
    rows = [
        (n, "w " * (1 + n * n % 97), "hot" if n % 3 else f"s{n % 4}")
        for n in range(1_500)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    plan_df = plan_mix(docs_df, (5, 2, 1), fan_in=fan_in)
    for row in (
        plan_df.groupBy("source", "target", "source_size")
        .agg({"copies": "collect_set"})
        .collect()
    ):
        assert all(abs(copies - row.target / row.source_size) < 1 for copies in row[-1])
    totals_df = (
        plan_df.selectExpr("source", "target", "size * copies as taken")
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        abs(num_words - target) <= 97 / 2
        for _, target, num_words in totals_df.collect()
    )

    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert collect_sorted_tuples(
        plan_mix(docs_df.repartition(5), (5, 2, 1), fan_in=fan_in)
    ) == collect_sorted_tuples(plan_df)


def test_round_pair_rounds_one_count_and_preserves_total_words_and_expected_values():
    outcomes = np.array(
        [
            mixing._round_pair(1.3, 10, 0.6, 25, draw)
            for draw in (np.arange(10_000) + 0.5) / 10_000
        ]
    )
    assert (outcomes % 1 == 0).any(axis=1).all()
    assert outcomes @ [10, 25] == pytest.approx(1.3 * 10 + 0.6 * 25)
    assert outcomes.mean(axis=0) == pytest.approx([1.3, 0.6], abs=1e-3)


def test_mix_sources_upsamples_whole_rows_and_handles_edge_cases(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "", None),
        (4, "w " * 50_000, None),
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    mixed_df = mix_sources(docs_df, (5, 2, 1))
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "copies")) == {
        (1, "mine"): 6,
        (None, "mine"): 3,
        (4, "mine"): 1,
    }
    assert collect_sorted_tuples(mixed_df.filter("doc_id is null"), "copy") == [
        (1,),
        (2,),
        (3,),
    ]


def test_source_with_many_duplicate_rows_meets_target(spark, tmp_path):
    rows = [(7, "a b c", "a", n % 3) for n in range(700)] + [
        (n, "d e f", "b", 0) for n in range(1_000, 1_770)
    ]
    docs_df = spark.createDataFrame(rows, f"{SCHEMA}, row_rank int")
    mixed_df = mix_sources(docs_df, (5, 2, 1))
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        ("a", 1_050),
        ("b", 420),
    ]
    assert collect_sorted_tuples(
        mixed_df.filter("doc_id = 7").groupBy("copy").count()
    ) == [(1, 700), (2, 350)]
    assert collect_sorted_tuples(
        mix_sources(docs_df.repartition(5), (5, 2, 1))
    ) == collect_sorted_tuples(mixed_df)

    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert Counter(
        collect_sorted_tuples(
            source_mix(spark, str(tmp_path)).filter("doc_id = 7"), "taken"
        )
    ) == {(3,): 350, (6,): 350}
