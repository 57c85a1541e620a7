"""Helpers for building small input tables and checking results against DuckDB on the same files."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from formtally.sources.schemas import AMOUNT, TABLE_COLUMNS
from formtally.sql_spec import load_query_sql, prepend_definitions

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT: pa.decimal128(18, 2),
}


def make_form_row(company_id, period, submitted_at=None, **fields):
    """Build a form row from ISO date strings and numeric amounts."""
    return {
        "company_id": company_id,
        "period": period and date.fromisoformat(period),
        "submitted_at": submitted_at and datetime.fromisoformat(submitted_at),
        **{field: Decimal(str(amount)) for field, amount in fields.items()},
    }


def make_registry_row(row_no, hash_key, inn, parent=None, name=None):
    """Build a registry row."""
    return {
        "row_no": row_no,
        "hash": hash_key,
        "inn": inn,
        "parent": parent,
        "name": name,
    }


def write_table(path, table, rows):
    """Write tuple or dict rows to one Parquet file, filling missing columns with nulls."""
    columns = TABLE_COLUMNS[table]
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=400)


def write_tables(source_dir, **rows_by_table):
    """Write all source tables and return the directory path. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        write_table(
            f"{source_dir}/{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(source_dir)


def read_tables(source_dir, *tables):
    """Read the given source tables (default: all) in the format that ``write_tables`` accepts."""
    return {
        t: pq.read_table(f"{source_dir}/{t}.parquet").to_pylist()
        for t in tables or TABLE_COLUMNS
    }


def run_sql(source_dir, statement):
    """Run a complete SQL statement on the source tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def select(source_dir, sql):
    """Run a SELECT with the shared SQL definitions prepended and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(source_dir, prepend_definitions(sql)).to_pylist()
    ]


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in expected.schema if field.type == pa.float64()
    ]
    exact_columns = [
        name for name in expected.column_names if name not in float_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_columns).to_pylist(),
        expected.select(exact_columns).to_pylist(),
    ):
        assert actual_row == expected_row, f"{actual_row} != {expected_row}"
    for name in float_columns:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, err_msg=name
        )


def assert_matches_sql(actual, query_name, source_dir):
    """Assert that an Arrow table matches the result of the query's SQL on the source tables."""
    assert_same_rows(actual, run_sql(source_dir, load_query_sql(query_name)))


def collect_sorted_rows(df):
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
