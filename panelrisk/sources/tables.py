"""Declared schemas for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = Mapping[str, str]

# Dollar amount columns in a finance filing. Each has an imputation flag named x<column>.
AMOUNT_COLUMNS = (
    "f2d01",  # tuition
    "f2d16",  # revenue
    "f2a02",  # assets
    "f2a03",  # liabilities
    "f2b02",  # expenses, collected in all years
    "f2b04",  # change in net assets, collected in all years
    "f2a04",  # unrestricted net assets
    "f2a05b",  # temporarily restricted net assets
    "f2i03",  # change in net assets, later years only
    "f2i05",  # expendable net assets, later years only
    "f2i07",  # expenses, later years only
    "f2h01",  # endowment at the start of the year
    "f2h02",  # endowment at the end of the year
)
FLAG_COLUMNS = {amount: f"x{amount}" for amount in AMOUNT_COLUMNS}

_LINE_KEY_SCHEMA = {"line_id": "bigint", "unitid": "bigint", "survey_year": "int"}
_LISTING_SCHEMA = {
    "unitid": "bigint",
    "instnm": "string",
    "stabbr": "string",
    "control": "int",
    "sector": "int",
}
_STATUS_SCHEMA = {
    "closedat": "string",
    "cyactive": "int",
    "deathyr": "int",
    "act": "string",
}

SCHEMAS: Mapping[str, Schema] = {
    "finance_filings": {
        **_LINE_KEY_SCHEMA,
        **dict.fromkeys(AMOUNT_COLUMNS, "string"),
        "f2fha": "int",
        **dict.fromkeys(FLAG_COLUMNS.values(), "string"),
        "received_at": "timestamp",
    },
    "enrollment_counts": {
        **_LINE_KEY_SCHEMA,
        "effylev": "int",
        "efytotlt": "double",
        "xeytotlt": "string",
        "received_at": "timestamp",
    },
    "directory_current": {**_LISTING_SCHEMA, **_STATUS_SCHEMA},
    "directory_editions": {"edition_year": "int", **_LISTING_SCHEMA, **_STATUS_SCHEMA},
    "directory_prior": _LISTING_SCHEMA,
    "outside_ratings": {
        "unitid": "bigint",
        "as_of_year": "int",
        "score": "double",
        "outcome": "boolean",
    },
    "survey_files": {
        "file_name": "string",
        "survey": "string",
        "survey_year": "int",
        "text_encoding": "string",
        "header_bytes": "binary",
    },
    "survey_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_bytes": "binary",
    },
    "feature_catalog": {
        "feature": "string",
        "feature_no": "int",
        "display_name": "string",
    },
    "model_nodes": {
        "tree_no": "bigint",
        "node_no": "bigint",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "null_goes_left": "boolean",
        "leaf_value": "double",
        "cover": "bigint",
    },
    "orders": {
        "o_custkey": "bigint",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
    },
    "customer": {"c_custkey": "bigint", "c_mktsegment": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of an input table; any others are never scanned."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def create_small_table(
    spark: SparkSession, schema: Schema, records: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of known size from driver-side records, such as file headers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    rows = [dict(zip(schema, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))
