"""Helpers for building test DataFrames, comparing results and inspecting query plans."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark: SparkSession, rows: list, ddl: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return conn.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect the rows of a result as plain tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal, ignoring row order and floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(collect_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(v, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each shuffle in a plan."""
    return re.findall(r"Arguments: (?:hash|range)partitioning\((\w+)", plan)
