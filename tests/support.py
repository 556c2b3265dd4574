"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.plans.catalog import Query, get_check_sql
from millrace.sources.datasets import DATASETS, Dataset
from tests import brute_force
from tests.awkward import START


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after START, which falls on a UTC hour boundary."""
    return START + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or mappings. Missing keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def add_file(
    data_dir: str | Path, dataset: Dataset, rows: Iterable[Sequence | Mapping]
) -> str:
    """Add a Parquet file with a later mtime than the dataset's other files and return its directory."""
    dataset_dir = Path(dataset.path(str(data_dir)))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(dataset_dir.iterdir()))
    temp_path = dataset_dir / f".part-{file_index}"
    pq.write_table(create_arrow_table(dataset.schema, rows), temp_path)
    os.utime(temp_path, (at(file_index).timestamp(),) * 2)
    temp_path.rename(dataset_dir / f"part-{file_index}.parquet")
    return str(dataset_dir)


def make_log_row(
    offset: int, seconds: float, partition: int = 0, **columns: object
) -> dict:
    """Build a log row with an offset, partition, timestamp and any extra columns."""
    return {
        "log_offset": offset,
        "log_partition": partition,
        "log_time": at(seconds),
        **columns,
    }


def delete_last_commits(root_dir: Path) -> int:
    """Delete the last commit of each stream under `root_dir` to simulate a crash just before it."""
    commit_dirs = list(root_dir.glob("**/checkpoint/commits"))
    for commit_dir in commit_dirs:
        last_batch_id = max(int(commit.name) for commit in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    return len(commit_dirs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def connect_to_datasets(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset present in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'; SET threads = 2")
    for dataset in DATASETS.values():
        path = dataset.path(data_dir)
        if os.path.exists(path):
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {dataset.name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    floats = [f"{value:.6e}" for value in row if isinstance(value, float)]
    non_floats = [value for value in row if not isinstance(value, float)]
    return [
        repr(value.timestamp() if getattr(value, "tzinfo", None) else value)
        for value in non_floats
    ], floats


def _alike(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicate counts.

    Floats are compared with a tolerance because summation order can vary.
    """
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_alike, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else field.type)
        for field in table.schema
    ]


def has_exact_answer(query: Query) -> bool:
    return (
        query.__name__ in brute_force.REFERENCE_QUERIES
        or get_check_sql(query) is not None
    )


def assert_exact_answer(
    query: Query, result: pa.Table, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that `result` matches the query's SQL or brute-force reference.

    Columns omitted by the reference must contain no nulls.
    """
    reference_sql = get_check_sql(query)
    if reference_sql:
        expected = connection.sql(reference_sql).to_arrow_table()
        actual = result.select(
            [name for name in result.column_names if name in expected.column_names]
        )
        assert _column_types(actual) == _column_types(
            expected
        ), f"{actual.schema} is not {expected.schema}"
        assert_same_rows(actual, collect_rows(expected))
    else:
        actual = result.drop_columns(
            brute_force.JOB_GENERATED_COLUMNS.get(query.__name__, [])
        )
        assert_same_rows(
            actual, brute_force.REFERENCE_QUERIES[query.__name__](connection)
        )
    for name in set(result.column_names) - set(actual.column_names):
        assert (
            result[name].null_count == 0
        ), f"{name} is assigned by the job and must be filled"
