from riskframes.sources import tables
from tests.growth.rows import make_price_feed


def test_bronze_upsert_avoids_shuffle(spark, warehouse, staged_plans):
    table = tables.PRICE_FEED.bronze
    for load_date in ("2025-01-01", "2025-01-02"):
        warehouse.upsert(
            table,
            make_price_feed(spark, range(50), loaded=load_date),
            key=["ingestion_ts"],
        )
    assert "Exchange" not in staged_plans[0]
    assert warehouse.read(table).count() == 100
