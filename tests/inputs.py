"""Builders for small test input tables. All rows, including the malformed ones, are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskframes.settings import (
    COMMODITY_CODES,
    CONTRACT_TYPES,
    STANDARD_MARGIN_SCHEDULE,
)
from riskframes.sources.inputs import (
    FX_RECORD_SCHEMA,
    INPUT_SCHEMAS,
    PRICE_RECORD_SCHEMA,
    TRADE_CONTRACT_SCHEMA,
    Columns,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NAN, INF = float("nan"), float("inf")


def parse_utc(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def day(offset: int) -> date:
    """Return the date `offset` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(offset)


def make_trade(contract_id: str = "T1", **overrides) -> tuple:
    """Build a `trade_contracts` row, defaulting to a USD forward on 100 t of nickel at 18,000."""
    defaults = (
        contract_id,
        "forward",
        "Ni",
        100.0,
        18_000.0,
        None,
        day(0),
        day(300),
        "Acme",
        "USD",
        1.0,
        None,
        "active",
    )
    return tuple({**dict(zip(TRADE_CONTRACT_SCHEMA, defaults)), **overrides}.values())


def make_price_record(
    commodity: str, price_date: date, price: float, ingested_at: datetime
) -> tuple:
    """Build a `price_records` row."""
    return (
        "R",
        commodity,
        price_date,
        price,
        "USD/t",
        *[None] * 5,
        "dealer",
        ingested_at,
    )


def to_arrow(columns: Columns, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame, where `schema` is an input table name or a 'name type, name type' string."""
    columns = INPUT_SCHEMAS.get(schema) or dict(
        field.split() for field in schema.split(",")
    )
    return spark.createDataFrame(to_arrow(columns, rows))


def make_daily_series_df(
    spark: SparkSession,
    key_col: str,
    value_col: str,
    series: Mapping[str, Sequence[float | None]],
) -> DataFrame:
    """Build a DataFrame with each series' values on consecutive days."""
    rows = [
        (name, day(offset), value)
        for name, values in series.items()
        for offset, value in enumerate(values)
    ]
    return make_df(
        spark, f"{key_col} string, price_date date, {value_col} double", rows
    )


def write_inputs(directory: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, columns in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow(columns, rows_by_table.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small input tables with edge cases: ties, infinities, negative rates, and extreme dates."""
    rng = random.Random(seed)
    days = [date(2023, 11, 1) + timedelta(offset) for offset in range(620)]
    prices = _generate_price_records(rng, days)
    rates = _generate_fx_records(rng, days)
    trades = _generate_trade_contracts(rng, days)
    return {
        "commodity_prices": _add_duplicate_and_incomplete_rows(
            rng, _generate_quotes(rng, days), keep_last=True
        ),
        "fx_rates": _add_duplicate_and_incomplete_rows(
            rng, _generate_fx_quotes(rng, days), keep_last=True
        ),
        "physical_contracts": _add_duplicate_and_incomplete_rows(
            rng, _generate_physical_contracts(rng, days), keep_last=True
        ),
        "price_records": _add_duplicate_and_incomplete_rows(
            rng, prices, keep_last=True
        ),
        "fx_records": _add_duplicate_and_incomplete_rows(rng, rates),
        "trade_contracts": _add_duplicate_and_incomplete_rows(rng, trades),
        "csv_lines": _generate_csv_lines(
            rng, [row[:-1] for row in prices], rates, trades
        ),
        "portfolios": _PORTFOLIOS,
        "portfolio_weights": _WEIGHTS,
        "margin_schedule": [
            *STANDARD_MARGIN_SCHEDULE[:2],
            ("Cu", "copper", 0.08, 0.04),
            ("Zn", "Nickel", 0.2, 0.1),
        ],
    }


_INVALID_DATES = [
    "2024-02-30",
    "2024-3-05",
    " 2024-03-05",
    "2024-03-05 ",
    "2024-03-05T00",
    "2024-03-05\n",
    "",
    "2024",
]
_PORTFOLIOS = [
    ("single", None, None, None),
    ("mixed", 0.9, 10, 2.5e7),
    ("equal", 0.975, 2, -1e6),
    ("hedged", 0.51, 5, 1e6),
    ("flat", 0.95, 3, 1e6),
    ("stepped", 0.8, 1, 1e6),
    ("worst day", 1.0, 480, 1e6),
    ("too long", 0.99, 1000, 0.0),
    ("unquoted", 0.99, 1, 1e6),
    ("one return", 0.99, 1, 1e6),
    ("holds nothing", 0.99, 1, 1e6),
    ("percent", 95.0, 1, 1e6),
    ("no horizon", 0.99, 0, 1e6),
    ("nan", NAN, 1, INF),
]
_WEIGHTS = [
    ("single", "Nickel", 1.0),
    ("mixed", "nickel", 0.25),
    ("mixed", "NICKEL", 0.25),
    ("mixed", "Copper", 0.6),
    ("mixed", "Cobalt", NAN),
    ("equal", "Nickel", None),
    ("equal", "Weekly é", INF),
    ("hedged", "Nickel", -1.5),
    ("hedged", "Copper", 1.0),
    ("hedged", "Flat", 0.0),
    ("flat", "Flat", 1.0),
    ("stepped", "Stepped", 1.0),
    ("worst day", "Cobalt", 1.0),
    ("too long", "Cobalt", 1.0),
    ("unquoted", "Nickel", 0.5),
    ("unquoted", "Tin", 0.5),
    ("one return", "Two days", 1.0),
    ("percent", "Copper", 1.0),
    ("no horizon", "Copper", 1.0),
    ("unregistered", "Copper", 2.0),
]


def _random_arrival_time(rng: random.Random, market_day: date) -> datetime:
    delay = timedelta(
        rng.choice([0] * 12 + [1, 7, 8, 90, -20]),
        minutes=rng.choice([0, 420, 420, 427, 720, 1439]),
    )
    return datetime.combine(market_day, time(), timezone.utc) + delay


def _maybe_inject_edge_case(rng: random.Random, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.04 else value


def _add_duplicate_and_incomplete_rows(
    rng: random.Random, rows: list[tuple], keep_last: bool = False
) -> list[tuple]:
    """Add exact duplicates and copies with one field set to null (never the last field if `keep_last`)."""
    incomplete_rows = []
    for row in rng.sample(rows, len(rows) // 15):
        null_index = rng.randrange(len(row) - keep_last)
        incomplete_rows.append((*row[:null_index], None, *row[null_index + 1 :]))
    all_rows = rows + rng.sample(rows, len(rows) // 15) + incomplete_rows
    return rng.sample(all_rows, len(all_rows))


def _generate_quotes(rng: random.Random, days: list[date]) -> list[tuple]:
    calendars = {
        "Nickel": days,
        "Cobalt": days,
        "Copper": days[:-15],
        "Weekly é": days[::7],
        "Nickel ": days[500:],
    }
    rows = []
    for name, calendar in calendars.items():
        base_price = rng.uniform(5_000, 30_000)
        for market_day in calendar:
            base_price *= 1 + rng.gauss(0, 0.02)
            for _ in range(rng.choice([1, 2, 3])):
                price = _maybe_inject_edge_case(
                    rng,
                    round(base_price * rng.choice([1, 1, 1.001]), 2),
                    0.0,
                    -1.0,
                    NAN,
                    INF,
                    base_price * 10,
                )
                date_str = _maybe_inject_edge_case(
                    rng, market_day.isoformat(), *_INVALID_DATES
                )
                raw_name = _maybe_inject_edge_case(
                    rng, name, name.upper(), name.lower()
                )
                unit = rng.choice(["USD/t", "USD/tonne"])
                rows.append(
                    (
                        date_str,
                        raw_name,
                        price,
                        unit,
                        rng.choice(["a", "A", ""]),
                        _random_arrival_time(rng, market_day),
                    )
                )
    edge_case_quotes = [
        *(("Flat", market_day, 50.0) for market_day in days),
        *(
            ("Stepped", market_day, rng.choice([64.0, 64.0, 128.0, 256.0]))
            for market_day in days
        ),
        ("Two days", days[3], 10.0),
        ("Two days", days[9], 11.0),
        ("One day", days[-1], 5.0),
    ]
    rows += [
        (
            market_day.isoformat(),
            name,
            price,
            "USD/t",
            "a",
            _random_arrival_time(rng, market_day),
        )
        for name, market_day, price in edge_case_quotes
    ]
    return rows + [
        (date_str, "Cobalt", 9_000.0, "USD/t", "a", parse_utc("2024-02-01"))
        for date_str in ("0001-01-01", "9999-12-31")
    ]


def _generate_fx_quotes(rng: random.Random, days: list[date]) -> list[tuple]:
    return [
        (
            _maybe_inject_edge_case(rng, market_day.isoformat(), *_INVALID_DATES),
            _maybe_inject_edge_case(
                rng, rng.choice(["EUR", "AUD", "USD"]), "eur", "EUR ", "XAU"
            ),
            _maybe_inject_edge_case(rng, rng.uniform(0.6, 1.2), 0.0, -1.0, NAN, INF),
            _random_arrival_time(rng, market_day),
        )
        for market_day in rng.choices(days[100:], k=1500)
    ]


def _generate_physical_contracts(rng: random.Random, days: list[date]) -> list[tuple]:
    commodities = [
        "Nickel",
        "Nickel",
        "nickel",
        "Nickel ",
        "Cobalt",
        "WEEKLY É",
        "Flat",
        "Two days",
        "One day",
        "Tin",
        "",
    ]
    rows = []
    for start_date in rng.choices(days, k=900):
        commodity = rng.choice(commodities)
        quantity = _maybe_inject_edge_case(
            rng, rng.lognormvariate(4, 1.5), 0.0, -40.0, NAN, INF
        )
        price = (
            50.0
            if commodity == "Flat"
            else _maybe_inject_edge_case(rng, rng.uniform(5_000, 30_000), 0.0, NAN)
        )
        margin = _maybe_inject_edge_case(
            rng, rng.gauss(4 + len(commodity) / 2, 0.5), 0.0, 45.0, NAN
        )
        date_str = _maybe_inject_edge_case(
            rng, start_date.isoformat(), "0001-01-01", "9999-12-31", *_INVALID_DATES
        )
        customer = (
            "Unrated"
            if commodity == "One day"
            else rng.choice(["Acme", "acme", "", 'Métaux "Est", SA', "金属"])
        )
        rows.append(
            (
                f"P{rng.randrange(700)}",
                commodity,
                quantity,
                price,
                margin,
                customer,
                date_str,
                _random_arrival_time(rng, start_date),
            )
        )
    return rows


def _generate_price_records(rng: random.Random, days: list[date]) -> list[tuple]:
    rows = []
    for i, market_day in enumerate(rng.choices(days[::3], k=1500)):
        code = _maybe_inject_edge_case(
            rng, rng.choice(["Ni", "Ni", "Co", "Cu", "Li"]), "ni", "Zn"
        )
        price = _maybe_inject_edge_case(
            rng, float(rng.randrange(80, 120)), 0.0, -5.0, NAN, INF
        )
        rows.append(
            (
                f"R{i}",
                code,
                market_day,
                price,
                "USD/t",
                1.0,
                *[None] * 4,
                "a",
                _random_arrival_time(rng, market_day),
            )
        )
    date_outliers = [("Ni", date(1960, 3, 1)), ("Zn", date(2025, 9, 1))]
    return rows + [
        make_price_record(code, market_day, 1.0, parse_utc("2024-06-01"))
        for code, market_day in date_outliers
    ]


def _generate_fx_records(rng: random.Random, days: list[date]) -> list[tuple]:
    rows = []
    for i, market_day in enumerate(rng.choices(days[60:], k=400)):
        rate = _maybe_inject_edge_case(rng, rng.uniform(0.6, 1.2), 0.0, -1.0, NAN, INF)
        rows.append(
            (
                f"X{i}",
                rng.choice(["EUR", "AUD", "USD", "eur"]),
                market_day,
                rate,
                None,
                None,
                "a",
            )
        )
    return [*rows, ("X", "JPY", date(2025, 6, 10), 0.0071, None, None, "a")]


def _generate_trade_contracts(rng: random.Random, days: list[date]) -> list[tuple]:
    return [
        (
            f"T{rng.randrange(350)}",
            _maybe_inject_edge_case(rng, rng.choice(CONTRACT_TYPES), "Swap"),
            _maybe_inject_edge_case(rng, rng.choice(COMMODITY_CODES), "Zn", "ni"),
            _maybe_inject_edge_case(
                rng, rng.lognormvariate(4, 1), 100.0, 0.0, NAN, INF
            ),
            rng.choice([rng.uniform(70, 130)] * 8 + [None, 0.0, -5.0, NAN]),
            rng.choice([rng.uniform(70, 130)] * 8 + [None, 0.0, INF]),
            _maybe_inject_edge_case(rng, start_date, date(1950, 1, 1), days[0]),
            _maybe_inject_edge_case(
                rng,
                start_date + timedelta(rng.choice([-3, 0, 1, 20, 100, 700])),
                date(9999, 12, 31),
            ),
            rng.choice(["Acme", "acme", "", 'Métaux "Est", SA', "金属"]),
            _maybe_inject_edge_case(
                rng, rng.choice(["USD", "EUR", "AUD", "JPY", "CHF", None]), "usd"
            ),
            rng.choice([1.0, 1.0, 0.9, 1.1, 0.0, -1.0, None, NAN]),
            rng.choice([None, None, None, 0.2, 0.0, -0.5, 11.0, NAN]),
            rng.choice(["active", "closed", None]),
        )
        for start_date in rng.choices(days, k=500)
    ]


def _generate_csv_lines(
    rng: random.Random, prices: list[tuple], rates: list[tuple], trades: list[tuple]
) -> list[tuple]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    lines = []
    for record_type, schema, rows in (
        ("prices", PRICE_RECORD_SCHEMA, prices),
        ("fx", FX_RECORD_SCHEMA, rates),
        ("contracts", TRADE_CONTRACT_SCHEMA, trades),
    ):
        for line_number, row in enumerate(rows, start=1):
            line = ",".join(map(format_field, row))
            truncated_line = line.rpartition(",")[0].replace('"', "")
            malformed_lines = (
                line + ",",
                truncated_line,
                line.replace("-", "/"),
                ",".join(schema),
                "",
            )
            lines.append(
                (
                    len(lines),
                    record_type,
                    f"{record_type}.csv",
                    line_number,
                    _maybe_inject_edge_case(rng, line, *malformed_lines),
                )
            )
    return lines
