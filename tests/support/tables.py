"""Helpers for building tables as lists of dictionaries, exporting them to Parquet and querying them with DuckDB."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet

from lendlake.sources import schemas

SCHEMAS = schemas.TABLES | {
    feed.name: feed
    for feed in (
        schemas.LOAN_REQUESTS,
        schemas.LOAN_RETURNS,
        schemas.DESK_EVENTS,
        schemas.PAYMENT_RECEIPTS,
    )
}

_ARROW_TYPES = {
    schemas.ID: pa.int64(),
    schemas.INT: pa.int32(),
    schemas.TEXT: pa.string(),
    schemas.TIME: pa.timestamp("us"),
    schemas.PRICE: pa.decimal128(10, 2),
    schemas.MONEY: pa.decimal128(18, 2),
}

Rows = list[dict]

at = datetime.fromisoformat


def make_rows(columns: str, *values: tuple) -> Rows:
    """Build row dictionaries from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def to_arrow(name: str, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table with a table or feed's declared schema. Missing columns are null."""
    fields = [
        (column, _ARROW_TYPES[data_type])
        for column, data_type in SCHEMAS[name].columns.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_export(export_dir: Path, tables: Mapping[str, Rows]) -> Path:
    """Write one Parquet file per table and feed. Those missing from ``tables`` are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        parquet.write_table(
            to_arrow(name, tables.get(name, [])), export_dir / f"{name}.parquet"
        )
    return export_dir


def read_export(export_dir: Path) -> dict[str, Rows]:
    """Read the tables and feeds present in an export."""
    return {
        name: parquet.read_table(file).to_pylist()
        for name, file in _files(export_dir).items()
    }


def query_duckdb(export_dir: Path, query: str) -> pa.Table:
    """Run a SQL query against an export in DuckDB."""
    with duckdb.connect() as connection:
        for name, file in _files(export_dir).items():
            connection.read_parquet(str(file)).create_view(name)
        return pa.table(connection.sql(query))


def to_multiset(rows: Iterable[Mapping]) -> Counter:
    """Count rows for order-independent comparison, dropping nulls and rounding floats to ten significant digits."""
    return Counter(
        frozenset(
            (name, f"{value:.10g}" if isinstance(value, float) else value)
            for name, value in drop_null_values(row).items()
        )
        for row in rows
    )


def drop_null_values(row: Mapping) -> dict:
    """Return the non-null fields of a row."""
    return {name: value for name, value in row.items() if value is not None}


def _files(export_dir: Path) -> dict[str, Path]:
    return {
        name: file
        for name in SCHEMAS
        if (file := export_dir / f"{name}.parquet").exists()
    }
