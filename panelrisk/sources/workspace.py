"""An output directory for intermediate Parquet tables, CSV exports and summary reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelrisk.operators.bounded import collect_at_most
from panelrisk.operators.ordering import sort_for_write
from panelrisk.sources.keyed_table import KeyedTable
from panelrisk.sources.raw_files import CSV_QUOTE_OPTIONS
from panelrisk.storage import Location, new_shared_path

log = logging.getLogger(__name__)

# Reports have one row per year, cohort or fold.
MAX_REPORT_ROWS = 10_000

PERIOD = "survey_year"

# Standard CSV that round-trips text exactly: quotes are doubled and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    **CSV_QUOTE_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Workspace:
    """The named outputs of a job. ``out_dir`` defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = Location(spark, out_dir or new_shared_path(spark, "output"))

    def location(self, name: str) -> Location:
        return self.root / name

    def path(self, name: str) -> str:
        return self.location(name).path

    def write(
        self, name: str, df: DataFrame, sort_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table, overwriting any existing one, and read it back."""
        output_df = sort_for_write(df, sort_cols) if sort_cols else df
        output_df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def export(self, name: str, df: DataFrame, sort_cols: Sequence[str]) -> None:
        """Write sorted CSV part files, each with a header, overwriting any existing export."""
        writer = sort_for_write(df, sort_cols).write.options(**CSV_DIALECT)
        writer.csv(self.path(name), mode="overwrite")

    def read_export(self, name: str, schema: StructType) -> DataFrame:
        """Read an export, validating its header. Only columns selected downstream are parsed."""
        reader = self.spark.read.options(
            **CSV_DIALECT, multiLine=True, enforceSchema=False
        )
        return reader.csv(self.path(name), schema=schema, mode="FAILFAST")

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.location(name), keys, PERIOD if PERIOD in keys else None)

    def report(self, name: str, summary_df: DataFrame) -> None:
        """Collect a summary and save it as a report, sorted by its first column."""
        rows = sorted(
            collect_at_most(summary_df, MAX_REPORT_ROWS, f"the report {name}")
        )
        self.record(name, [row.asDict() for row in rows])

    def record(self, name: str, records: list[dict]) -> None:
        """Log the records and write them to ``reports/<name>.json``."""
        for record in records:
            log.info(
                "%s: %s",
                name,
                ", ".join(f"{key}={value}" for key, value in record.items()),
            )
        self._report_file(name).write_line(json.dumps(records))

    def read_report(self, name: str) -> list[dict]:
        """Return the records of the named report, or an empty list if it does not exist."""
        file = self._report_file(name)
        line = file.first_line() if file.exists() else ""
        return json.loads(line) if line else []

    def read_reports(self, folder: str) -> list[dict]:
        """Return the combined records of all reports named ``<folder>/*``."""
        files = self.location(f"reports/{folder}").children()
        names = (file.removesuffix(".json") for file in files)
        return [
            record for name in names for record in self.read_report(f"{folder}/{name}")
        ]

    def _report_file(self, name: str) -> Location:
        return self.location(f"reports/{name}.json")
