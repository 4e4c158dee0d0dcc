"""Reading results, and comparing them with the same results stated in DuckDB SQL."""

from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row


def collect_by_key(result: DataFrame, *key: str) -> dict[object, Row]:
    """The rows by a key, which must be unique; by default the first column."""
    rows = result.collect()
    indexed = {itemgetter(*key or [0])(row): row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def collect_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Some or all columns of every row, in sorted order with nulls first."""
    chosen = result.select(*columns or "*")
    return [tuple(row) for row in chosen.orderBy(chosen.columns).collect()]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL with every input table in a folder registered under its name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Same columns, types and rows in any order, with doubles equal up to their rounding noise."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    doubles_last = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    order = [(field.name, "ascending") for field in doubles_last]
    actual = actual.sort_by(order)
    expected = expected.sort_by(order)
    for field in actual.schema:
        wrong = np.flatnonzero(
            ~_compare_values(actual[field.name], expected[field.name])
        )
        examples = list(
            zip(
                actual.take(wrong[:2]).to_pylist(), expected.take(wrong[:2]).to_pylist()
            )
        )
        assert not len(
            wrong
        ), f"{field.name} differs in {len(wrong)} of {actual.num_rows} rows: {examples}"


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if actual.type != pa.float64():
        return np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())],
            dtype=bool,
        )
    a, b = actual.to_numpy(), expected.to_numpy()
    same_nulls = actual.is_null().to_numpy() == expected.is_null().to_numpy()
    return same_nulls & np.isclose(a, b, rtol=1e-9, atol=1e-12, equal_nan=True)
