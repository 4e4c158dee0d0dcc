"""Definitions of all tables written by the jobs."""

from dataclasses import dataclass, replace

from riskframes.sources import inputs
from riskframes.sources.inputs import INPUT_SCHEMAS, Columns
from riskframes.sources.warehouse import Table


def _define_double_columns(*names: str) -> Columns:
    return dict.fromkeys(names, "double")


def _define_ingestion_table(
    name: str, columns: Columns, stamp: str = "ingestion_ts"
) -> Table:
    """Define a table that each load appends to. For streaming appends, `write_id` identifies the micro-batch."""
    return Table(name, {**columns, "write_id": "string"}, day=stamp)


def _define_date_partitioned_table(
    name: str, columns: Columns, *key_columns: str
) -> Table:
    """Define a table partitioned by `calculation_date`."""
    return Table(
        name,
        columns | {"calculation_date": "date"},
        (*key_columns, "calculation_date"),
        ("calculation_date",),
    )


@dataclass(frozen=True)
class Feed:
    """An input feed, with a bronze table for complete rows and a quarantine table for incomplete rows."""

    source: str
    name: str

    @property
    def bronze(self) -> Table:
        return replace(
            _define_ingestion_table(f"bronze.{self.name}", INPUT_SCHEMAS[self.source]),
            clustered=True,
        )

    @property
    def quarantine(self) -> Table:
        return replace(
            _define_ingestion_table(
                f"quarantine.{self.name}", INPUT_SCHEMAS[self.source]
            ),
            grain="year",
        )


@dataclass(frozen=True)
class CsvLayout:
    """A CSV schema, with a bronze table for well-formed lines and a quarantine table for malformed lines."""

    name: str
    fields: Columns

    @property
    def bronze(self) -> Table:
        columns = {**self.fields, "ingested_at": "timestamp", "file_name": "string"}
        return Table(f"bronze.csv_{self.name}", columns, bucket_by="file_name")

    @property
    def quarantine(self) -> Table:
        columns = {
            "file_name": "string",
            "raw_line": "string",
            "ingested_at": "timestamp",
        }
        return Table(f"quarantine.csv_{self.name}", columns)


PRICE_FEED = Feed("commodity_prices", "commodity_prices")
FX_FEED = Feed("fx_rates", "fx_rates")
CONTRACT_FEED = Feed("physical_contracts", "contracts")
FEEDS = (PRICE_FEED, FX_FEED, CONTRACT_FEED)

PRICE_CSV = CsvLayout("prices", inputs.PRICE_RECORD_SCHEMA)
FX_CSV = CsvLayout("fx", inputs.FX_RECORD_SCHEMA)
CONTRACT_CSV = CsvLayout("contracts", inputs.TRADE_CONTRACT_SCHEMA)

CSV_LEDGER = Table(
    "bronze.csv_ledger",
    {
        "layout": "string",
        "file_name": "string",
        "loaded_by": "int",
        **dict.fromkeys(
            ["lines_read", "rows_loaded", "lines_quarantined", "lines_skipped"],
            "bigint",
        ),
    },
    key=("layout", "file_name"),
)

_CLEAN_PRICE_SCHEMA = {
    "commodity_upper": "string",
    "price_date": "date",
    "commodity": "string",
    "price": "double",
    "unit": "string",
    "quality_score": "double",
    "ingestion_ts": "timestamp",
    "silver_ts": "timestamp",
}
# For rows upserted by a numbered batch, `inserted_by` and `written_by` hold the first and last batch to write them.
SILVER_PRICES = Table(
    "silver.commodity_prices",
    {**_CLEAN_PRICE_SCHEMA, "inserted_by": "int", "written_by": "int"},
    key=("commodity_upper", "price_date"),
    day="price_date",
    bucket_by="commodity_upper",
    clustered=True,
)
# Loads that the portfolio close has merged into the silver prices table since it was last overwritten.
MERGED_LOADS = Table("silver.merged_price_loads", {"ingestion_ts": "timestamp"})
SILVER_FX_RATES = Table(
    "silver.fx_rates",
    {
        "currency": "string",
        "price_date": "date",
        **_define_double_columns("rate_to_usd", "quality_score"),
        "ingestion_ts": "timestamp",
        "silver_ts": "timestamp",
    },
    key=("currency", "price_date"),
    day="price_date",
    grain="year",
)
SILVER_CONTRACTS = Table(
    "silver.contracts",
    {
        **inputs.CONTRACT_FEED_SCHEMA,
        **_define_double_columns("notional_usd", "margin_usd", "quality_score"),
        "silver_ts": "timestamp",
    },
    key=("contract_id",),
    bucket_by="contract_id",
    clustered=True,
)
CONTRACT_OBSERVATIONS = Table(
    "silver.contract_sightings",
    inputs.CONTRACT_FEED_SCHEMA,
    key=("contract_id", "ingestion_ts"),
    bucket_by="contract_id",
)
CONTRACT_VERSIONS = Table(
    "silver.contract_versions",
    {
        "contract_id": "string",
        "version_no": "int",
        **{
            name: dtype
            for name, dtype in inputs.CONTRACT_FEED_SCHEMA.items()
            if name != "ingestion_ts"
        },
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "notional_change_usd": "double",
    },
    key=("contract_id", "version_no"),
    bucket_by="contract_id",
)
ACCEPTED_PRICE_RECORDS = Table("silver.price_records", INPUT_SCHEMAS["price_records"])
ACCEPTED_TRADE_CONTRACTS = Table("silver.trade_contracts", inputs.TRADE_CONTRACT_SCHEMA)
TRADE_BOOK = Table(
    "silver.contracts_cleaned",
    {
        name.replace("margin_pct", "margin_rate"): dtype
        for name, dtype in inputs.TRADE_CONTRACT_SCHEMA.items()
    },
    key=("contract_id",),
)
PRICE_RETURNS = Table(
    "silver.price_returns",
    {
        "commodity_upper": "string",
        "price_date": "date",
        **_define_double_columns("price", "daily_return"),
    },
)

PRICE_VOLATILITY = replace(
    SILVER_PRICES,
    name="gold.price_volatility",
    columns={
        **_CLEAN_PRICE_SCHEMA,
        **_define_double_columns(
            "prev_price", "daily_return", "volatility_3d", "volatility_pct"
        ),
    },
)
MONTHLY_TOTALS = Table(
    "gold.monthly_series_totals",
    {
        "commodity_upper": "string",
        "month": "date",
        "days": "bigint",
        "price_sum": "double",
        "volatile_days": "bigint",
        "volatility_sum": "double",
    },
    key=("commodity_upper", "month"),
    day="month",
    grain="year",
    bucket_by="commodity_upper",
)
UNIT_VAR = Table(
    "gold.value_at_risk",
    {
        "commodity_upper": "string",
        **_define_double_columns(
            "avg_price", "avg_vol_pct", "var_95_pct", "cvar_99_pct"
        ),
    },
    key=("commodity_upper",),
    bucket_by="commodity_upper",
)
CONTRACT_RISK = replace(
    SILVER_CONTRACTS,
    name="gold.contract_risk",
    columns={
        **SILVER_CONTRACTS.columns,
        **_define_double_columns("pv95", "worst_case_usd"),
        "risk_level": "string",
    },
)
MARGIN_IMPACTS = _define_date_partitioned_table(
    "gold.margin_impacts",
    {
        "contract_id": "string",
        "commodity": "string",
        "calculation_date": "date",
        **_define_double_columns(
            "notional_usd", "mark_to_market_usd", "unrealized_pnl_usd"
        ),
        **_define_double_columns("margin_required_usd", "margin_buffer_usd"),
        "margin_call_triggered": "boolean",
        "exposure_contribution_pct": "double",
        "price_missing": "boolean",
        "fx_missing": "boolean",
        "computed_at": "timestamp",
    },
    "contract_id",
)
EXPOSURE_SUMMARY = _define_date_partitioned_table(
    "gold.exposure_summary",
    {
        "calculation_date": "date",
        "contract_count": "bigint",
        "margin_calls": "bigint",
        **_define_double_columns(
            "total_notional_usd", "total_mtm_usd", "total_unrealized_pnl_usd"
        ),
        **_define_double_columns(
            "total_margin_required_usd", "total_margin_buffer_usd", "avg_margin_pct"
        ),
    },
)
MARGIN_ALERTS = Table(
    "gold.margin_alerts",
    {
        "contract_id": "string",
        "commodity": "string",
        "counterparty": "string",
        "alert_ts": "timestamp",
        "price_date": "date",
        "price_usd": "double",
    },
    key=("contract_id",),
    bucket_by="contract_id",
)
# Results over a portfolio's full history have a `window_days` of 0.
VAR_RESULTS = Table(
    "gold.var_results",
    {
        "portfolio_id": "string",
        "calculation_date": "date",
        "method": "string",
        "window_days": "int",
        "confidence_level": "double",
        "time_horizon_days": "int",
        "portfolio_value_usd": "double",
        "observations": "bigint",
        **_define_double_columns(
            "var_usd", "var_pct", "cvar_usd", "expected_shortfall_usd"
        ),
        "breaches_last_year": "bigint",
        "expected_breaches": "double",
        "computed_at": "timestamp",
    },
    key=("portfolio_id", "method", "window_days", "calculation_date"),
    partition_by=("method", "window_days"),
    day="calculation_date",
)
VAR_CLOSES = Table(
    "gold.var_closes",
    {
        "portfolio_id": "string",
        "calculation_date": "date",
        "method": "string",
        "window_days": "int",
        "observations": "bigint",
        "last_return_date": "date",
        **_define_double_columns("var_usd", "var_pct", "cvar_usd"),
    },
    VAR_RESULTS.key,
    partition_by=("calculation_date", "method", "window_days"),
)
VAR_COMPONENTS = Table(
    "gold.var_components",
    {
        "portfolio_id": "string",
        "calculation_date": "date",
        "window_days": "int",
        "component_var": "map<string,double>",
    },
    key=("portfolio_id", "window_days", "calculation_date"),
    partition_by=("window_days", "calculation_date"),
)
VAR_CONTRIBUTIONS = Table(
    "gold.var_contributions",
    {
        "portfolio_id": "string",
        "calculation_date": "date",
        "window_days": "int",
        "commodity_upper": "string",
        **_define_double_columns("weight", "component_var_usd", "euler_var_usd"),
    },
    (*VAR_COMPONENTS.key, "commodity_upper"),
    VAR_COMPONENTS.partition_by,
)
FEED_COUNTS = _define_ingestion_table(
    "silver.feed_tallies",
    {
        "interval_start": "timestamp",
        "commodity_upper": "string",
        "quotes": "bigint",
        "late_quotes": "bigint",
        "max_delay_days": "int",
    },
    stamp="interval_start",
)
FEED_MONITOR = Table(
    "gold.feed_monitor",
    {
        "interval_start": "timestamp",
        "quotes": "bigint",
        "invalid_quotes": "bigint",
        "late_quotes": "bigint",
        "max_delay_days": "int",
        "series_quoted": "bigint",
    },
    key=("interval_start",),
    day="interval_start",
    grain="year",
)

MODEL_RUNS = Table(
    "ml.runs",
    {
        "run_name": "string",
        "model_type": "string",
        "features": "string",
        **_define_double_columns("rmse", "r2"),
        "model_path": "string",
        "trained_at": "timestamp",
    },
)
MARGIN_PREDICTIONS = Table(
    "ml.margin_predictions",
    {
        "contract_id": "string",
        **_define_double_columns(
            "margin_pct", "predicted_margin_pct", "predicted_margin_usd"
        ),
    },
    key=("contract_id",),
)

CONTRACT_RISK_RANKING = Table(
    "reports.contract_risk_ranking",
    {
        "contract_id": "string",
        "row_rank": "bigint",
        "commodity": "string",
        **_define_double_columns("notional_usd", "worst_case_usd"),
        "risk_level": "string",
    },
)
COMMODITY_VAR_RANKING = Table(
    "reports.commodity_var_ranking",
    {
        "commodity_upper": "string",
        "row_rank": "bigint",
        **_define_double_columns("avg_price", "var_95_pct", "cvar_99_pct"),
    },
)
BOOK_BY_COMMODITY = Table(
    "reports.book_by_commodity",
    {
        "commodity": "string",
        "row_rank": "bigint",
        "contracts": "bigint",
        **_define_double_columns("total", "avg_margin"),
    },
)
_RANKED_CONTRACT_COLUMNS = {
    "contract_id": "string",
    "row_rank": "bigint",
    "commodity": "string",
    "notional_usd": "double",
}
TOP_CONTRACTS = _define_date_partitioned_table(
    "reports.top_contracts_by_risk",
    {
        **_RANKED_CONTRACT_COLUMNS,
        **_define_double_columns(
            "mark_to_market_usd", "unrealized_pnl_usd", "margin_required_usd"
        ),
        "margin_call_triggered": "boolean",
        "exposure_contribution_pct": "double",
    },
    "contract_id",
)
MARGIN_CALL_ALERTS = _define_date_partitioned_table(
    "reports.margin_call_alerts",
    {
        **_RANKED_CONTRACT_COLUMNS,
        **_define_double_columns(
            "unrealized_pnl_usd",
            "margin_required_usd",
            "margin_buffer_usd",
            "exposure_contribution_pct",
        ),
        "counterparty": "string",
        "maturity_date": "date",
    },
    "contract_id",
)
PNL_BY_COMMODITY = _define_date_partitioned_table(
    "reports.pnl_by_commodity",
    {
        "commodity": "string",
        "row_rank": "bigint",
        "contract_count": "bigint",
        **_define_double_columns("total_notional", "total_mtm", "total_pnl", "pnl_pct"),
    },
    "commodity",
)

LATE_QUOTES = replace(
    _define_ingestion_table("quarantine.late_quotes", inputs.PRICE_FEED_SCHEMA),
    grain="year",
)
REJECTED_PRICE_RECORDS = Table(
    "quarantine.price_records", {**INPUT_SCHEMAS["price_records"], "errors": "string"}
)
REJECTED_TRADE_CONTRACTS = Table(
    "quarantine.trade_contracts", {**inputs.TRADE_CONTRACT_SCHEMA, "errors": "string"}
)
REJECTED_CSV_CONTRACTS = Table(
    "quarantine.csv_trade_contracts", REJECTED_TRADE_CONTRACTS.columns
)
FAILED_RESULTS = Table(
    "quarantine.risk_results",
    {"check_name": "string", "row_key": "string", "value": "double"},
)


def get_rejected_portfolios_table(method: str) -> Table:
    """Return the quarantine table for portfolios whose settings are invalid for a value-at-risk method."""
    return Table(
        f"quarantine.{method}_portfolios",
        {**INPUT_SCHEMAS["portfolios"], "errors": "string"},
    )
