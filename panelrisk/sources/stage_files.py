"""Read panels and matrices from CSV, whether exported here, edited or produced externally."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelrisk.functions.parsing import parse_as_type
from panelrisk.functions.sql import columns
from panelrisk.sources.tables import Schema
from panelrisk.sources.workspace import CSV_DIALECT
from panelrisk.storage import Location


class StageFile:
    """A CSV table stored as either a ``<name>_csv`` export or a single ``<name>.csv`` file.

    Columns are matched by header name, ignoring case, surrounding whitespace and order.
    """

    def __init__(self, folder: Location, name: str):
        locations = [
            loc
            for loc in (folder / f"{name}_csv", folder / f"{name}.csv")
            if loc.exists()
        ]
        if not locations:
            raise FileNotFoundError(f"{folder} holds neither {name}_csv nor {name}.csv")
        if len(locations) > 1:
            raise ValueError(f"{folder} holds both {name}_csv and {name}.csv")
        self.location = locations[0]
        raw_df = self._cells("\n")
        if raw_df.columns and raw_df.columns[-1].endswith("\r"):
            raw_df = self._cells("\r\n")
        self.columns = [column.strip().lower() for column in raw_df.columns]
        self._text = raw_df.toDF(*self.columns)

    def read(self, schema: Schema) -> DataFrame:
        """Select and cast the columns in ``schema``. Empty or unparseable values become null."""
        if missing := [name for name in schema if name not in self.columns]:
            raise ValueError(f"{self.location} lacks the columns {missing}")
        return self._text.select(
            *columns(**{n: _cast_text(f"`{n}`", t) for n, t in schema.items()})
        )

    def _cells(self, line_sep: str) -> DataFrame:
        reader = self.location.spark.read.options(**CSV_DIALECT | {"lineSep": line_sep})
        return reader.csv(
            self.location.path, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )


def _cast_text(text_expr: str, data_type: str) -> str:
    if data_type in ("boolean", "date"):
        return f"try_cast({text_expr} AS {data_type})"
    return parse_as_type(text_expr, data_type)
