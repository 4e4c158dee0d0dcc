import pytest
from pyspark.sql.functions import desc, expr

from riskframes.operators import joins
from riskframes.operators.joins import asof_join, salted_join
from riskframes.operators.rows import (
    get_latest_snapshot,
    filter_trailing_days,
    with_row_rank,
)
from tests.comparison import collect_sorted_tuples
from tests.inputs import day, make_df


def test_row_rank_is_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5_000).withColumn(
        "score", expr("case id % 3 when 0 then 7 when 1 then id % 50 end")
    )
    ranked = collect_sorted_tuples(
        with_row_rank(df, [desc("score"), "id"]), "row_rank", "id"
    )
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.score is None, -(row.score or 0), row.id)
    )
    assert ranked == [(rank, row.id) for rank, row in enumerate(sorted_rows, start=1)]


def test_latest_snapshot_uses_global_max_date(spark):
    df = make_df(
        spark,
        "id string, calculation_date date",
        [("a", day(1)), ("a", day(2)), ("b", day(1))],
    )
    assert collect_sorted_tuples(get_latest_snapshot(df)) == [("a", day(2))]


def test_trailing_days_has_inclusive_start_and_no_upper_bound(spark):
    df = make_df(spark, "price_date date", [(day(9),), (day(10),), (day(99),)])
    assert collect_sorted_tuples(
        filter_trailing_days(df, "price_date", as_of=day(40))
    ) == [(day(10),), (day(99),)]


def test_asof_join_matches_latest_record_on_or_before_date(spark):
    history = make_df(
        spark,
        "k string, price_date date, x double",
        [("a", day(2), 1.0), ("a", day(5), 2.0)],
    )
    lookup_keys = [
        ("a", 1),
        ("a", 2),
        ("a", 4),
        ("a", 4),
        ("a", 900),
        ("b", 3),
        (None, 3),
    ]
    rows = [
        (row_id, key, day(offset)) for row_id, (key, offset) in enumerate(lookup_keys)
    ] + [(7, "a", None)]
    joined = asof_join(
        make_df(spark, "n int, k string, due date", rows), history, "k", "due", ["x"]
    )
    assert [x for _, x in collect_sorted_tuples(joined, "n", "x")] == [
        None,
        1.0,
        1.0,
        1.0,
        2.0,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("listed_hot_keys", [1, 100])
def test_salted_join_matches_plain_join_even_when_hot_keys_exceed_limit(
    spark, monkeypatch, listed_hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", listed_hot_keys)
    facts = spark.range(600).withColumn(
        "k", expr("if(id % 3 = 0, 0, if(id % 7 = 0, null, id % 20))")
    )
    lookup = spark.range(60).selectExpr("id % 15 as k", "id as value")
    salted = salted_join(facts, lookup, "k", spread_by="id", rows_per_salt=5)
    assert collect_sorted_tuples(salted, "k", "id", "value") == collect_sorted_tuples(
        facts.join(lookup, "k")
    )
