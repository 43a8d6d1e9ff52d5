"""Helpers for building small test inputs and comparing results."""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from cartcast.plans import Query

SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<bigint>": "BIGINT[]",
    "array<double>": "DOUBLE[]",
}


def hour(text: str) -> datetime:
    """Parse an "MM-dd HH" string as a datetime in 2014."""
    return datetime.strptime(f"2014-{text}", "%Y-%m-%d %H")


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its sibling `_sql` module, if any."""
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run SQL in an in-memory DuckDB database with a view for each referenced table in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
                connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows are equal as multisets. Floats may differ by the relative or absolute tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        field_matches = (
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(
            field_matches
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected_schema = [
        (name, dtype)
        for name, dtype, *_ in run_duckdb_query(f"DESCRIBE {sql}", data_dir)
    ]
    actual_schema = [(name, SQL_TYPES[dtype]) for name, dtype in df.dtypes]
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_same_rows(collect_sorted_rows(df), run_duckdb_query(sql, data_dir))


def physical_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans, original_write = [], ClassicDataFrame.write

    def record_plan(df: DataFrame):
        plans.append(physical_plan(df))
        return original_write.fget(df)

    with mock.patch.object(ClassicDataFrame, "write", property(record_plan)):
        yield plans


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function reporting how many times it has been scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_row = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    return df.filter(count_row()), lambda: rows_read.value / row_count


def list_data_files(data_dir: str) -> list[Path]:
    """Recursively list the part files under a directory, sorted by path."""
    return sorted(Path(data_dir).rglob("part-*"))


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Raise `Stop` in place of the given call to a function or method, and assert that it aborts the block."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "Stop" in repr(exc_info.value) + str(exc_info.value)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors can't misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
