"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframes.settings import STANDARD_MARGIN_SCHEDULE
from riskframes.sources.sizing import configure_task_sizes

Columns = Mapping[str, str]

PRICE_FEED_SCHEMA = {
    "date": "string",
    "commodity": "string",
    "price_usd": "double",
    "unit": "string",
    "source": "string",
    "ingestion_ts": "timestamp",
}
FX_FEED_SCHEMA = {
    "date": "string",
    "currency": "string",
    "rate_to_usd": "double",
    "ingestion_ts": "timestamp",
}
CONTRACT_FEED_SCHEMA = {
    "contract_id": "string",
    "commodity": "string",
    "quantity_mt": "double",
    "contract_price": "double",
    "margin_pct": "double",
    "customer": "string",
    "start_date": "string",
    "ingestion_ts": "timestamp",
}
PRICE_RECORD_SCHEMA = {
    "price_id": "string",
    "commodity": "string",
    "price_date": "date",
    "price_usd": "double",
    "unit": "string",
    "volume": "double",
    "open_usd": "double",
    "high_usd": "double",
    "low_usd": "double",
    "close_usd": "double",
    "source": "string",
}
FX_RECORD_SCHEMA = {
    "fx_id": "string",
    "currency": "string",
    "price_date": "date",
    "rate_to_usd": "double",
    "bid": "double",
    "ask": "double",
    "source": "string",
}
TRADE_CONTRACT_SCHEMA = {
    "contract_id": "string",
    "contract_type": "string",
    "commodity": "string",
    "notional_volume_tonnes": "double",
    "strike_price_usd": "double",
    "current_price_usd": "double",
    "contract_date": "date",
    "maturity_date": "date",
    "counterparty": "string",
    "currency": "string",
    "fx_rate": "double",
    "margin_pct": "double",
    "status": "string",
}

INPUT_SCHEMAS: Mapping[str, Columns] = {
    "commodity_prices": PRICE_FEED_SCHEMA,
    "fx_rates": FX_FEED_SCHEMA,
    "physical_contracts": CONTRACT_FEED_SCHEMA,
    "price_records": {**PRICE_RECORD_SCHEMA, "ingested_at": "timestamp"},
    "fx_records": FX_RECORD_SCHEMA,
    "trade_contracts": TRADE_CONTRACT_SCHEMA,
    "csv_lines": {
        "line_id": "bigint",
        "layout": "string",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
    "portfolios": {
        "portfolio_id": "string",
        "confidence_level": "double",
        "time_horizon_days": "int",
        "portfolio_value_usd": "double",
    },
    "portfolio_weights": {
        "portfolio_id": "string",
        "commodity": "string",
        "weight": "double",
    },
    "margin_schedule": {
        "commodity": "string",
        "commodity_name": "string",
        "base_rate": "double",
        "buffer_rate": "double",
    },
}


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session's task sizes for an input table and read it with its declared schema."""
    configure_task_sizes(spark, get_input_path(data_dir, table_name))
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(
        get_input_path(data_dir, table_name)
    )


def create_standard_margin_schedule(spark: SparkSession) -> DataFrame:
    """Create a `margin_schedule` DataFrame from the standard rates, for desks without a custom schedule."""
    return spark.createDataFrame(
        list(STANDARD_MARGIN_SCHEDULE), to_ddl(INPUT_SCHEMAS["margin_schedule"])
    )
