from riskframes.operators.cleaning import clean_prices
from tests.comparison import collect_sorted_tuples
from tests.growth.rows import make_price_feed


def test_clean_prices_sorts_within_partitions_before_shuffle(spark, plan_of):
    cleaned_df = clean_prices(
        make_price_feed(spark, [0, 1], loaded="2025-01-02").union(
            make_price_feed(spark, [1], price=200.0)
        )
    )
    assert "Sort [hash(commodity" in plan_of(cleaned_df).rpartition("Exchange")[2]
    assert collect_sorted_tuples(cleaned_df, "price") == [(100,), (201,)]
