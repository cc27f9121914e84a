"""Helpers for reading and writing test tables without Spark, and for comparing results."""

import json
import math
import uuid
from collections import namedtuple
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from textmon.sources.tables import SCHEMAS

_BATCH_METRIC_FIELDS = {
    "epoch": pa.int32(),
    "n_rows": pa.int32(),
    "loss": pa.float64(),
    "n_correct": pa.int32(),
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "array<struct<epoch:int,n_rows:int,loss:double,n_correct:int>>": pa.list_(
        pa.struct(_BATCH_METRIC_FIELDS)
    ),
}


def write_table(data_dir, name, rows):
    """Append tuples to a table as one Parquet file, simulating a streaming input batch."""
    columns = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    arrays = {
        column: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (column, data_type) in enumerate(columns)
    }
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.table(arrays), path)
    return path


def read_table_rows(data_dir, name):
    return collect_rows(pq.read_table(Path(data_dir) / f"{name}.parquet"))


def read_deduplicated_feed(data_dir, name):
    """Return a feed's rows, deduplicated by ID and sorted by timestamp, then ID."""
    rows_by_id = {row[0]: row for row in read_table_rows(data_dir, name)}
    return sorted(rows_by_id.values(), key=lambda row: (row.ts, row[0]))


def collect_rows(result):
    """Collect a DataFrame or Arrow table as named tuples with UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [row_type(*map(_to_utc, row.values())) for row in table.to_pylist()]


def read_json_lines(folder):
    files = [
        path for path in Path(folder).rglob("part-*") if "_temporary" not in path.parts
    ]
    return [
        json.loads(line)
        for path in files
        for line in path.read_text().split("\n")
        if line
    ]


def assert_rows_equal(actual, expected):
    """Assert that rows match, ignoring order and floating-point rounding error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.register(name, pq.read_table(path))
        relation = connection.sql(sql)
        assert result_df.columns == relation.columns
        assert_rows_equal(
            result_df, [tuple(map(_to_utc, row)) for row in relation.fetchall()]
        )


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row):
    """Sort on rounded values so float error cannot reorder rows; break ties at full precision."""

    def format_value(value):
        if isinstance(value, int) or isinstance(value, float) and value.is_integer():
            return str(int(value))
        return f"{value:.6g}" if isinstance(value, float) else str(value)

    floats = [value for value in row if isinstance(value, float)]
    return [(value is None, format_value(value)) for value in row], floats
