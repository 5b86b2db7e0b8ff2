"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from orderlens.sources.layouts import LAYOUTS
from orderlens.sources.tables import create_small_df

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def thorough(*cases: object) -> list:
    """Mark additional cases of a slow parametrised test to run only with ``--thorough``."""
    return [pytest.param(case, marks=pytest.mark.thorough) for case in cases]


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func`` on each case in a thread pool and return the completed futures, keyed by case.

    A single job on tiny tables would leave most cores idle.
    """
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def day(text: str) -> date:
    return date.fromisoformat(text)


def _coerce_value(value: object, data_type: DataType) -> object:
    if isinstance(value, str) and isinstance(data_type, DateType):
        return day(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping] = (), **defaults: object
) -> DataFrame:
    """Create a DataFrame with the named table's declared schema.

    Rows only need the relevant columns. Dates may be ISO strings, and IDs default to a sequence starting at 1.
    """
    schema = LAYOUTS[name].schema
    records = [
        {"line_id": row_id, "lot_id": row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    unknown = {column for record in records for column in record} - {
        "line_id",
        "lot_id",
        *schema.names,
    }
    assert not unknown, f"{name} has no columns {unknown}"
    return create_small_df(
        spark,
        [[_coerce_value(r.get(f.name), f.dataType) for f in schema] for r in records],
        schema,
    )


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so that floating-point noise does not affect row order."""
    exact = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default), sorted nulls first, as tuples or as scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = actual_row == expected_row or all(
            _same_value(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that ``result`` has the same columns, types and rows as the SQL query, and return the row count."""
    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    types = [
        _SQL_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} {expected.columns} {types}"
    rows = result.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def frame(df: DataFrame) -> pd.DataFrame:
    """Convert a small DataFrame to pandas, with dates as timestamps so that they can be subtracted."""
    return df.toArrow().to_pandas(date_as_object=False)


def assert_mean(sample: Sequence[float], expected: float | Sequence[float]) -> None:
    """Assert that the mean error is within five standard errors of zero. ``expected`` may be scalar or element-wise."""
    errors = np.asarray(sample, dtype=float) - np.asarray(expected, dtype=float)
    assert abs(errors.mean()) <= 5 * errors.std() / math.sqrt(
        len(errors)
    ), f"the mean is off by {errors.mean()}"


def assert_shares(sample: pd.Series, shares: Mapping) -> None:
    """Assert that the sample contains only the given values (which may include None) in about the given proportions."""
    assert set(sample.dropna()) <= set(shares) and (
        None in shares or sample.notna().all()
    )
    for value, share in shares.items():
        assert_mean(sample.isna() if value is None else sample == value, share)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, after adaptive query execution."""
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def shuffled_columns(formatted_plan: str) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in a formatted plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", formatted_plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@contextmanager
def actions(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the formatted plan of each Spark action run in the block. The yielded list is populated on exit."""

    def get_executions() -> object:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    plans, prior_executions = [], get_executions()
    last_prior_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield plans
    newest_first = get_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_prior_id
    ):
        plans.append(execution.physicalPlanDescription())


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
