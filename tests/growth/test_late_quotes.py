import pytest
from pyspark.sql.functions import lit

from riskframes.operators import changes
from riskframes.operators.cleaning import clean_prices
from riskframes.operators.series import with_price_volatility, unit_var
from riskframes.plans import incremental
from riskframes.plans.layers import VOLATILITY_COLUMNS
from riskframes.sources import tables
from riskframes.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.growth.rows import make_price_feed


@pytest.fixture
def series_reworked_by(spark, tmp_path, monkeypatch):
    """Provide a helper that loads tin quotes into a tin and zinc table, verifies it, and returns the re-merged commodities."""

    def ingest_quotes(days):
        tin_df = make_price_feed(spark, range(0, 60, 2))
        batch_df = make_price_feed(spark, days)
        history_df = tin_df.union(tin_df.withColumn("commodity", lit("Zinc")))
        merged_commodities = []
        original_volatility_changes = changes.volatility_changes

        def volatility_changes_spy(stored_df, prices_df):
            merged_commodities.extend(
                name
                for (name,) in collect_sorted_tuples(
                    stored_df.select("commodity").distinct()
                )
            )
            return original_volatility_changes(stored_df, prices_df)

        monkeypatch.setattr(changes, "volatility_changes", volatility_changes_spy)
        warehouse = Warehouse(spark, str(tmp_path), buckets=1)
        for feed_df in (history_df, batch_df):
            incremental.update_volatility(warehouse, clean_prices(feed_df))
        expected_df = with_price_volatility(clean_prices(history_df.union(batch_df)))
        stored_df = warehouse.read(tables.PRICE_VOLATILITY)
        assert_same_rows(
            *(
                df.select(*VOLATILITY_COLUMNS).toArrow()
                for df in (stored_df, expected_df)
            )
        )
        assert_same_rows(
            warehouse.read(tables.UNIT_VAR).toArrow(), unit_var(expected_df).toArrow()
        )
        return merged_commodities

    return ingest_quotes


def test_late_quote_merges_only_affected_series(series_reworked_by):
    assert series_reworked_by([29]) == ["Tin"]


def test_new_months_do_not_merge_unaffected_series(series_reworked_by, monkeypatch):
    monkeypatch.setattr(incremental, "_MAX_LISTED_MONTHS", 2)
    assert series_reworked_by([29, *range(60, 150, 10)]) == ["Tin"]


def test_backfill_over_month_limit_merges_whole_partitions(
    series_reworked_by, monkeypatch
):
    monkeypatch.setattr(incremental, "_MAX_LISTED_MONTHS", 1)
    assert series_reworked_by([29, 41]) == ["Tin", "Zinc"]
