"""Helpers for writing small test tables and reading tables and results back as Python objects."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from bunkhouse.model.feeds import EVENT_FEED, MASTER_FEED
from bunkhouse.model.spec import MONEY, TableSpec
from bunkhouse.model.store import STORE
from bunkhouse.model.warehouse import DIM_ROOM

INPUTS = (*STORE, DIM_ROOM, MASTER_FEED, EVENT_FEED)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    MONEY: pa.decimal128(10, 2),
}

Result = DataFrame | pa.Table


def write_rows(path: Path, spec: TableSpec, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema((field.name, ARROW_TYPES[field.type]) for field in spec.fields)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are empty, and missing columns are null."""
    for spec in INPUTS:
        write_rows(folder / f"{spec.name}.parquet", spec, tables.get(spec.name, []))
    return str(folder)


def read_tables(folder: str, *table_names: str) -> dict[str, list[dict]]:
    """Read the named tables from a data directory, defaulting to all input tables."""
    table_names = table_names or [spec.name for spec in INPUTS]
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in table_names
    }


def _to_arrow(result: Result) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def to_records(result: Result) -> list[dict]:
    return _to_arrow(result).to_pylist()


def to_sorted_tuples(result: Result, *columns: str) -> list[tuple]:
    """Return the selected columns (all by default) as row tuples, sorted with nulls last."""
    table = _to_arrow(result.select(list(columns)) if columns else result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in INPUTS:
            connection.read_parquet(f"{folder}/{spec.name}.parquet").create_view(
                spec.name
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, rounding floats to five decimal places."""

    def count_rows(rows: list[dict]) -> Counter:
        return Counter(
            tuple(
                sorted(
                    (name, round(value, 5) if isinstance(value, float) else value)
                    for name, value in row.items()
                )
            )
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result: Result, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match a DuckDB query, including row order if it ends in ORDER BY."""
    actual = _to_arrow(result)
    expected = run_sql(sql, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    if sql.splitlines()[-1].startswith("ORDER BY"):
        assert actual.to_pylist() == expected.to_pylist()
