from riskframes.operators.cleaning import clean_contracts, clean_prices
from riskframes.plans.refresh import build_gold
from riskframes.sources import tables
from tests.comparison import collect_sorted_tuples
from tests.growth.rows import make_price_feed
from tests.inputs import parse_utc, make_df


def test_contract_risk_uses_broadcast_join(spark, warehouse, monkeypatch, plan_of):
    contracts = [
        (name, name, 2.0, 10.0, 5.0, "Acme", "2024-01-01", parse_utc("2024-01-01"))
        for name in ("Tin", "Zinc")
    ]
    warehouse.replace(
        tables.SILVER_CONTRACTS,
        clean_contracts(make_df(spark, "physical_contracts", contracts)),
    )
    warehouse.replace(
        tables.SILVER_PRICES, clean_prices(make_price_feed(spark, range(9)))
    )
    plans, original_replace = {}, warehouse.replace

    def replace_spy(table, df):
        plans[table.name] = plan_of(df)
        return original_replace(table, df)

    monkeypatch.setattr(warehouse, "replace", replace_spy)
    build_gold(warehouse)
    assert "BroadcastHashJoin" in plans[tables.CONTRACT_RISK.name]
    assert collect_sorted_tuples(
        warehouse.read(tables.CONTRACT_RISK), "contract_id"
    ) == [("Tin",)]
