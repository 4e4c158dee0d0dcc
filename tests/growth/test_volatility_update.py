from riskframes.operators.cleaning import clean_prices
from riskframes.operators.series import with_price_volatility
from riskframes.plans.incremental import update_volatility
from riskframes.plans.layers import VOLATILITY_COLUMNS
from riskframes.sources import tables
from tests.comparison import assert_same_rows
from tests.growth.rows import make_price_feed


def test_late_quote_updates_stored_volatility_in_one_shuffle(
    spark, warehouse, staged_plans
):
    for days in (range(0, 90, 2), [59]):
        update_volatility(
            warehouse, clean_prices(make_price_feed(spark, days)), refresh_var=False
        )
    update_plans = [plan for plan in staged_plans if "volatility_3d" in plan]
    assert [(plan.count("Exchange"), plan.count("Join")) for plan in update_plans] == [
        (1, 0)
    ]
    expected_df = with_price_volatility(
        clean_prices(make_price_feed(spark, [*range(0, 90, 2), 59]))
    )
    stored_df = warehouse.read(tables.PRICE_VOLATILITY)
    assert_same_rows(
        *(df.select(*VOLATILITY_COLUMNS).toArrow() for df in (stored_df, expected_df))
    )
