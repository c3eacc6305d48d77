"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelrisk.queries import statements
from panelrisk.queries.index import all_queries
from panelrisk.sources.tables import SCHEMAS, create_small_table, table_path
from panelrisk.sources.workspace import Workspace
from tests.odd_tables import to_arrow


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a schema such as ``"id bigint, name string"``."""
    return create_small_table(
        spark, dict(field.split(maxsplit=1) for field in schema.split(",")), records
    )


def make_input_df(spark: SparkSession, table: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    return spark.createDataFrame(to_arrow(table, records))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the executed plan if an action has run on this same DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_queries(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    out_dirs: dict[str, str] | None = None,
) -> dict[str, Future]:
    """Return a completed future holding each query's Arrow table.

    Queries run concurrently because that is fastest on small data.
    """

    def run_query(name: str) -> pa.Table:
        options = {"out_dir": out_dirs[name]} if name in (out_dirs or {}) else {}
        return all_queries()[name](spark, data_dir, **options).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def read_csv_export(workspace: Workspace, name: str) -> list[dict]:
    """Read the rows of a CSV export in part-file order, without Spark."""
    rows = []
    for part_path in sorted(Path(workspace.path(name)).glob("part-*")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_statement(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.read_parquet(path).create_view(name)
        return pa.table(connection.sql(statement))


def stored(table: str, data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, table))


def run_named_statement(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL statements in DuckDB and return a pandas DataFrame."""
    return run_statement(statements.load_statement(name), data_dir).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, expected.schema
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        mismatches = [pair for pair in pairs if pair[0] != pair[1]]
        assert not mismatches, (name, mismatches[:5])
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-11, err_msg=name
        )
