"""Helpers for building small tables and comparing results."""

import inspect
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from bazaargraph.plans import JOBS
from bazaargraph.schema import Graph
from bazaargraph.sources.tables import TABLE_SCHEMAS

MIDNIGHT = datetime(2025, 3, 3)


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC datetime ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def event(seconds: float | None = 0, **fields: object) -> dict:
    """Build a valid event at the given time, with optional field overrides."""
    return {
        "timestamp": None if seconds is None else timestamp_at(seconds).isoformat(),
        "user_id": "u1",
        "user_city": "Town",
        "product_id": "p1",
        "product_cat": "Tools",
        "seller_id": "s1",
        "action_type": "AIME",
        "price": 10.0,
        **fields,
    }


def add_arrival_metadata(events: Iterable[dict]) -> list[dict]:
    """Add sequential file IDs and arrival times one second apart, keeping any existing values."""
    return [
        {"file_id": n, "landed_at": timestamp_at(n), **fields}
        for n, fields in enumerate(events)
    ]


def make_arrow_table(table_name: str, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table with a stored table's schema from dicts or tuples in column order."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Build a DataFrame with a stored table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Build a ``market_events`` DataFrame from events listed in arrival order."""
    return make_table_df(spark, "market_events", add_arrival_metadata(events))


def make_graph(
    spark: SparkSession, vertices: Iterable[tuple], edges: Iterable[tuple]
) -> Graph:
    """One batch of ``(id, type)`` vertices and ``(src, dst, relationship)`` edges."""
    return Graph(
        make_table_df(spark, "vertex_history", [(0, *vertex) for vertex in vertices]),
        make_table_df(spark, "edge_history", [(0, *edge) for edge in edges]),
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[dict | tuple]], n_files: int = 1
) -> str:
    """Write each table as Parquet files with increasing mtimes. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for n in range(n_files):
            path = data_dir / f"{name}.parquet" / f"{n}.parquet"
            chunk = rows[n * len(rows) // n_files : (n + 1) * len(rows) // n_files]
            pq.write_table(make_arrow_table(name, chunk), path)
            os.utime(path, (n + 1, n + 1))
    return str(data_dir)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``root``. Lone surrogates are written as invalid UTF-8 bytes."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode(errors="surrogateescape"))
    return str(root)


def write_landing_files(landing_dir: Path, *batches: Iterable[dict]) -> str:
    """Add one JSON Lines file per event batch to the landing directory, with increasing mtimes."""
    landing_dir.mkdir(exist_ok=True)
    for n, events in enumerate(batches, start=len(list(landing_dir.iterdir())) + 1):
        path = landing_dir / f"event_{n}.json"
        path.write_text("\n".join(map(json.dumps, events)))
        os.utime(path, (n, n))
    return str(landing_dir)


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL defined in the job's module, or None if there is none."""
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(query))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return [tuple(map(_normalize_value, row)) for row in table]


def _order(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding errors do not misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9) or repr(found) == repr(
            expected
        )
    return found == expected


def assert_same_rows(
    found: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that two results are equal as multisets of rows, within floating-point tolerance."""
    found, expected = (
        sorted(collect_rows(table), key=_order) for table in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row), (found_row, expected_row)
        assert all(map(_values_match, found_row, expected_row)), (
            found_row,
            expected_row,
        )
    assert len(found) == len(expected), (len(found), len(expected))


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
