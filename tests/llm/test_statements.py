"""Test that queries expressible in plain SQL return the same rows as their reference SQL."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from panelrisk.llm import queries
from panelrisk.llm.statements import load_statement
from panelrisk.sources.tables import table_path
from tests.support import assert_same_rows

QUERIES_BY_STATEMENT = {
    "near_duplicate_components": queries.near_duplicate_components,
    "quality_counts": queries.quality_verdicts,
}


@pytest.mark.parametrize("data", ["sample_data", "damaged_data"])
@pytest.mark.parametrize("name", QUERIES_BY_STATEMENT)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = pa.table(connection.sql(load_statement(name)))
    result = QUERIES_BY_STATEMENT[name](spark, data_dir)
    assert_same_rows(result.select(*expected.column_names).toArrow(), expected)
