from riskframes.operators.cleaning import clean_prices
from riskframes.sources import tables
from tests.growth.rows import make_price_feed


def test_cleaning_and_partitioning_prices_share_one_shuffle(
    spark, warehouse, staged_plans, files_of
):
    for _ in range(2):
        warehouse.replace_partitions(
            tables.SILVER_PRICES, clean_prices(make_price_feed(spark, [*range(40)] * 2))
        )
    assert [plan.count("Exchange") for plan in staged_plans] == [1]
    assert {file.suffixes[-2] for file in files_of(tables.SILVER_PRICES)} == {".zstd"}
    assert warehouse.read(tables.SILVER_PRICES).count() == 40
