"""Helpers for building small DataFrames and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tableprep.operators import joins
from tableprep.session import create_small_df

NAN = float("nan")


def make_double_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame of double columns from equal-length sequences."""
    values = [
        [None if x is None else float(x) for x in column] for column in columns.values()
    ]
    schema = ", ".join(f"`{name}` double" for name in columns)
    return create_small_df(spark, zip(*values, strict=True), schema)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, without sorting."""
    return [tuple(row) for row in df.collect()]


def values(df: DataFrame, name: str) -> list:
    """Collect the values of one column, without sorting."""
    return [row[name] for row in df.collect()]


def source(data_dir: str, name: str) -> pd.DataFrame:
    """Read a source table into pandas."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def count_jobs(spark: SparkSession, work: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by ``work``."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        work()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator) -> Iterator:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths by disabling broadcasts and partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with patch.object(joins, "BROADCAST_BYTES", -1), settings(spark, overrides):
        yield


@contextmanager
def started_early(
    request, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``work`` for the ``name`` of every selected test that uses the requesting fixture.

    Query planning dominates jobs on small tables, so running a few concurrently is much faster.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {name: pool.submit(work, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(sql)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot pair up the wrong rows."""
    exact_key = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and comparing doubles to 1e-9."""
    actual_rows = rows(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows, expected {len(expected)}"
    for got, want in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} != {want}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL query."""
    expected = run_sql(data_dir, sql)
    expected_columns = [description[0] for description in expected.description]
    assert actual.columns == expected_columns, f"{actual.columns} != {expected_columns}"
    assert_rows_equal(actual, expected.fetchall())
