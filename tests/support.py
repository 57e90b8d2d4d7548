"""Test helpers for building small input tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from classreel import definitions
from classreel.sources import schemas


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[tuple]]:
    """Read the input tables from ``data_dir`` in the format that ``write_tables`` accepts."""
    return {
        name: to_sorted_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))
        for name in schemas.TABLES
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> list[tuple]:
    """Run the named SQL definition against the tables in ``data_dir`` and return the sorted rows."""
    return to_sorted_tuples(run_sql(data_dir, definitions.build_statement(name)))


def read_csv_exports(data_dir: str) -> dict[str, list[tuple]]:
    """Parse the CSV exports with the SQL definitions and return their rows along with the taxonomy."""
    tables = {
        "talks": run_sql_definition(data_dir, "csv_scan_talks"),
        "talk_details": run_sql_definition(data_dir, "csv_scan_details"),
    }
    list_rows = run_sql_definition(data_dir, "csv_scan_lists")
    for name in ("talk_images", "talk_tags", "related_videos"):
        tables[name] = [row[1:] for row in list_rows if row[0] == name]
    return tables | {
        "taxonomy": to_sorted_tuples(pq.read_table(f"{data_dir}/taxonomy.parquet"))
    }


def copy_with_first_half(source_dir: str, name: str, target_dir: Path) -> str:
    """Copy the input tables to ``target_dir``, keeping only the first half of the named table."""
    tables = read_tables(source_dir)
    return write_tables(
        target_dir, **tables | {name: tables[name][: len(tables[name]) // 2]}
    )


def bfs_levels(start: Any, neighbours: dict[Any, Iterable]) -> Iterator[set]:
    """Yield the set of nodes at each distance from ``start``, beginning at distance 0."""
    visited, frontier = set(), {start}
    while frontier:
        yield frontier
        visited |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - visited


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def records(result: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Return the rows as dictionaries."""
    return _to_arrow(result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows and nested structs to tuples and sort the rows with nulls first."""
    return sorted((_normalize_value(row) for row in records(result)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance as summation order varies."""
    actual = _to_arrow(actual)
    if not isinstance(expected, list):
        expected = _to_arrow(expected)
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
        expected = to_sorted_tuples(expected)
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple | list):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11)
    return left == right
