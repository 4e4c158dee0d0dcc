from riskframes.plans import closes
from tests.comparison import collect_sorted_tuples
from tests.inputs import parse_utc, day, write_inputs


def test_portfolio_close_pushes_down_ingestion_filter_and_includes_backfill(
    spark, warehouse, tmp_path, configure, staged_plans
):
    def run_close(run_name, days):
        feeds = {
            "commodity_prices": [
                (
                    str(day(n)),
                    "Tin",
                    10.0 + n * n,
                    "USD/t",
                    "dealer",
                    parse_utc(str(day(n))),
                )
                for n in days
            ],
            "portfolios": [("P", 0.99, 1, 1e6)],
            "portfolio_weights": [("P", "Tin", 1.0)],
        }
        results = closes.portfolio_close(
            spark,
            write_inputs(tmp_path / run_name, feeds),
            warehouse.root,
            day(max(days)),
        )
        return collect_sorted_tuples(results, "observations")

    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert run_close("first", [0, 1, 3]) == [(2,), (2,)]
    staged_plans.clear()
    assert run_close("second", range(6)) == [(5,), (5,)]
    assert any(
        "price_usd" in plan and "GreaterThanOrEqual(ingestion_ts,2024-01-03" in plan
        for plan in staged_plans
    )
