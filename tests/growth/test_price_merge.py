from riskframes.plans.incremental import merge_prices
from riskframes.sources import tables
from tests.comparison import collect_sorted_tuples
from tests.growth.rows import make_price_feed


def test_backfill_merge_uses_one_shuffle_and_no_joins(spark, warehouse, staged_plans):
    merge_prices(warehouse, make_price_feed(spark, [0, 1], loaded="2025-01-02"), 1)
    merge_prices(warehouse, make_price_feed(spark, [1, 2], price=200.0), 2)
    assert [(plan.count("Exchange"), plan.count("Join")) for plan in staged_plans] == [
        (1, 0),
        (1, 0),
    ]
    stored_rows = collect_sorted_tuples(
        warehouse.read(tables.SILVER_PRICES), "price", "inserted_by", "written_by"
    )
    assert stored_rows == [(100, 1, 1), (201, 1, 2), (202, 2, 2)]
