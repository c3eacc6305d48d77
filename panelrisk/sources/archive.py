"""Raw CSV files archived as two tables: ``survey_files`` (headers) and ``survey_lines`` (data)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from panelrisk.functions.sql import columns
from panelrisk.operators.bounded import collect_at_most
from panelrisk.sources.raw_files import Header, RawFolder, SurveyFile, decode_bytes
from panelrisk.sources.tables import read_table
from panelrisk.storage import Location, compute_content_digest

# There is one file per survey and year.
MAX_FILES = 10_000


class Archive:
    """Reader for the archived files in a data directory, optionally filtered by survey."""

    def __init__(self, spark: SparkSession, data_dir: str, surveys: Sequence[str] = ()):
        self.spark = spark
        self._lines = read_table(spark, data_dir, "survey_lines")
        self._listing = read_table(spark, data_dir, "survey_files")
        if surveys:
            self._listing = self._listing.filter(col("survey").isin(*surveys))
        self._entries = sorted(
            collect_at_most(self._listing, MAX_FILES, "the list of raw files")
        )
        self.files = tuple(
            SurveyFile(
                entry.file_name, entry.survey, entry.survey_year, entry.text_encoding
            )
            for entry in self._entries
        )

    def scan(self) -> tuple[list[Header], DataFrame]:
        """Read headers and non-empty data lines like ``RawFolder.scan``, without restoring files."""
        headers = [
            Header.parse(e.header_bytes.decode(e.text_encoding)) for e in self._entries
        ]
        decode_exprs = (
            ", ".join(decode_bytes("line_bytes", file.charset) for file in self.files)
            or "''"
        )
        lines = _with_file_number(self._lines, self.files).select(
            "file_no", "line_id", *columns(line=f"elt(file_no + 1, {decode_exprs})")
        )
        return headers, lines.filter("line != ''")

    def restore(self, raw_dir: str) -> RawFolder:
        """Restore the files byte for byte into per-year directories under ``<raw_dir>/<digest>``.

        The digest is a hash of the archive's content, so existing files are valid and are skipped.
        The lines are range-partitioned, so a large file is written by many tasks as ordered parts.
        """
        for file in self.files:
            path = PurePosixPath(file.name)
            if path.is_absolute() or ".." in path.parts:
                raise ValueError(f"{file.name} would lie outside the raw folder")

        selected_lines = _with_file_number(self._lines, self.files)
        root = Location(self.spark, raw_dir) / compute_content_digest(
            self._listing, selected_lines
        )
        missing_files = [file for file in self.files if not (root / file.name).exists()]
        if missing_files:
            self._write(missing_files, root)
        return RawFolder(self.spark, root.path, self.files)

    def _write(self, files: Sequence[SurveyFile], root: Location) -> None:
        """Write all files to a staging directory in one job, then move each to its final path."""
        staging_dir = root / f"_restore-{uuid.uuid4().hex}"
        # Headers get a null line_id so that they sort before the data lines.
        headers = self._listing.selectExpr(
            "NULL AS line_id", "file_name", "header_bytes"
        )
        (
            _with_file_number(self._lines.union(headers), files)
            .orderBy("file_no", "line_id")
            .selectExpr("file_no", "string(line_bytes)")
            .write.partitionBy("file_no")
            .option("maxRecordsPerFile", 0)
            .text(staging_dir.path, compression="none")
        )
        for file_no, file in enumerate(files):
            (staging_dir / f"file_no={file_no}").move_to(root / file.name)


def _with_file_number(lines: DataFrame, files: Sequence[SurveyFile]) -> DataFrame:
    """Filter to the lines of ``files`` and add each file's zero-based index as ``file_no``."""
    file_names = [file.name for file in files]
    file_index = (
        array_position(lit(file_names).cast("array<string>"), col("file_name")) - 1
    )
    return lines.filter(col("file_name").isin(file_names)).withColumn(
        "file_no", file_index.cast("int")
    )
