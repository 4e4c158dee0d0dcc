"""Mark-to-market valuation and margin requirements for trading contracts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from riskframes.functions.columns import ColumnOrName, as_column
from riskframes.functions.numeric import nonzero_or, round_to
from riskframes.settings import MARGIN_CALL_THRESHOLD

VALUATION_COLUMNS = (
    "notional_volume_tonnes",
    "strike_price_usd",
    "base_rate",
    "buffer_rate",
)


@dataclass(frozen=True)
class Valuation:
    """A contract's unrounded amounts in USD. `margin` includes `buffer`."""

    notional: Column
    mark_to_market: Column
    pnl: Column
    buffer: Column
    margin: Column
    called: Column

    def reported(self) -> list[Column]:
        """Return the amounts rounded to cents and the margin call flag, aliased to the margin table column names."""
        return [
            round_to(self.notional).alias("notional_usd"),
            round_to(self.mark_to_market).alias("mark_to_market_usd"),
            round_to(self.pnl).alias("unrealized_pnl_usd"),
            round_to(self.margin).alias("margin_required_usd"),
            round_to(self.buffer).alias("margin_buffer_usd"),
            self.called.alias("margin_call_triggered"),
        ]


def compute_valuation(
    price: ColumnOrName, fx_rate: ColumnOrName, threshold: float = MARGIN_CALL_THRESHOLD
) -> Valuation:
    """Value contracts at the given price and exchange rate. Rows must have the `VALUATION_COLUMNS`.

    Every contract is treated as long and linear, regardless of type. A null or zero strike defaults
    to the market price, giving zero P&L. A margin call is triggered when the loss exceeds `threshold`
    times the margin.
    """
    price = as_column(price)
    tonnes, strike, base_rate, buffer_rate = map(col, VALUATION_COLUMNS)
    notional = tonnes * price
    mark_to_market = (price - nonzero_or(strike, price)) * tonnes
    pnl = mark_to_market * as_column(fx_rate)
    buffer = notional * buffer_rate
    margin = notional * base_rate + buffer
    return Valuation(
        notional, mark_to_market, pnl, buffer, margin, called=pnl < -threshold * margin
    )
