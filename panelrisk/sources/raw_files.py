"""Read yearly CSV files whose columns, column order and encoding drift from year to year.

Files are scanned as text and then split into fields. Spark's CSV source binds columns by position,
does not expose a row's position in its file and drops lines containing only spaces. This reader
matches columns by name and gives every non-empty line a ``line_id`` that increases in file order.

A listed file is either a single file or a directory of ``part-<number>`` files that form the file
when concatenated in order. In both cases, read parallelism scales with file size.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrisk.functions.parsing import parse_as_type
from panelrisk.functions.sql import array_of, columns, with_sql_columns, literal
from panelrisk.sources.tables import Schema, to_ddl
from panelrisk.storage import Location

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
SURVEYS = ("finance", "enrollment", "directory")
_FILE_LIST_COLUMNS = ("survey", "year", "name", "encoding")

# Embedded quotes are doubled. Without the second option, Spark treats NUL as an escape character.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_PART_NUMBER_PATTERN = r"^part-([0-9]+)"
_PART_NAME_PATTERN = re.compile(_PART_NUMBER_PATTERN + r"[0-9A-Za-z_.-]*")

# monotonically_increasing_id() stores the per-partition row index in its low 33 bits. The other
# 30 bits of a line_id identify the file's input split.
_ROW_BITS = 33
_MAX_SPLITS = 1 << 30


@dataclass(frozen=True)
class SurveyFile:
    """An entry in the raw file list. ``name`` is its path relative to the raw directory."""

    name: str
    survey: str
    year: int
    encoding: str = "UTF-8"

    @property
    def charset(self) -> str:
        """The Spark charset name for the encoding. Handles aliases like 'latin-1', 'utf-8-sig'."""
        return (
            codecs.lookup(self.encoding)
            .name.upper()
            .removesuffix("-SIG")
            .replace("ISO", "ISO-")
        )


def format_file_list(files: Sequence[SurveyFile]) -> str:
    """Format the file list as CSV text for manual editing."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, _FILE_LIST_COLUMNS, lineterminator="\n")
    writer.writeheader()
    writer.writerows(map(asdict, files))
    return buffer.getvalue().rstrip("\n")


def read_file_list(location: Location) -> list[SurveyFile]:
    """Read and validate a CSV file list. A blank encoding defaults to UTF-8."""
    reader = csv.DictReader(io.StringIO(location.text()), skipinitialspace=True)
    if missing := [
        name for name in _FILE_LIST_COLUMNS if name not in (reader.fieldnames or ())
    ]:
        raise ValueError(f"{location} lacks the columns {missing}")
    files = [
        SurveyFile(
            entry["name"],
            entry["survey"],
            int(entry["year"]),
            entry["encoding"] or "UTF-8",
        )
        for entry in reader
    ]
    if unknown := sorted({file.survey for file in files} - set(SURVEYS)):
        raise ValueError(
            f"{location} names the surveys {unknown}; choose from {SURVEYS}"
        )
    if len({(file.survey, file.year) for file in files}) < len(files):
        raise ValueError(f"{location} lists several files for one survey and year")
    return files


@dataclass(frozen=True)
class Header:
    """A file's trimmed, lowercased column names and the subset that had surrounding spaces."""

    names: tuple[str, ...]
    padded: frozenset[str]

    @classmethod
    def parse(cls, line: str) -> Header:
        cells = next(csv.reader([line.removeprefix(BYTE_ORDER_MARK)]), [])
        names = tuple(cell.strip(' "').lower() for cell in cells)
        padded = frozenset(
            name for name, cell in zip(names, cells) if cell != cell.strip(" ")
        )
        return cls(names, padded)

    def position(self, name: str) -> int | None:
        """Return the column's zero-based index, or None if it is missing."""
        return self.names.index(name) if name in self.names else None


def decode_bytes(bytes_expr: str, charset: str) -> str:
    """Build SQL that decodes bytes to text. Invalid UTF-8 affects only the field containing it."""
    if charset == "UTF-8":
        return f"make_valid_utf8(string({bytes_expr}))"
    return f"decode(binary({bytes_expr}), {literal(charset)})"


def split_csv_line(line: str, headers: Sequence[Header]) -> str:
    """Build SQL to split a line into unquoted fields. Only lines with quotes use the CSV parser."""
    max_columns = max((len(header.names) for header in headers), default=0)
    fields = [f"c{i}" for i in range(max(max_columns, 1))]
    options = ", ".join(
        literal(item) for option in CSV_QUOTE_OPTIONS.items() for item in option
    )
    record = f"from_csv({line}, {literal(to_ddl(dict.fromkeys(fields, 'string')))}, map({options}))"
    parsed = f"transform(array({record}), r -> array({', '.join(f'r.{f}' for f in fields)}))[0]"
    return f"""if(contains({line}, '"'), {parsed}, split({line}, ','))"""


class RawFolder:
    """A directory of raw files, laid out as ``<year>/<file>.csv``, and its file list."""

    def __init__(self, spark: SparkSession, path: str, files: Sequence[SurveyFile]):
        self.spark = spark
        self.root = Location(spark, path)
        self.files = tuple(files)

    def only(self, survey: str, year: int | None = None) -> RawFolder:
        """Return a copy filtered to one survey and, optionally, one year."""
        files = [f for f in self.files if f.survey == survey and year in (None, f.year)]
        return RawFolder(self.spark, self.root.path, files)

    def locations(self) -> list[Location]:
        """Return the locations of the listed files. Raise FileNotFoundError if any is missing."""
        locations = [self.root / file.name for file in self.files]
        missing = [location.path for location in locations if not location.exists()]
        if missing:
            raise FileNotFoundError(f"listed files are missing: {', '.join(missing)}")
        return locations

    def read(self, schema: Schema, required: Sequence[str] = ()) -> DataFrame:
        """Union the files under one schema, prepending ``line_id`` and ``survey_year``.

        Columns outside the schema are dropped. Columns missing from a file are filled with nulls,
        unless they are ``required``, in which case a ValueError is raised.
        """
        if not self.files:
            fields = {"line_id": "bigint", "survey_year": "int", **schema}
            nulls = {
                name: f"CAST(NULL AS {data_type})" for name, data_type in fields.items()
            }
            return self.spark.range(0).select(*columns(**nulls))

        headers, lines_df = self.scan()
        for file, header in zip(self.files, headers):
            if missing := [name for name in required if name not in header.names]:
                raise ValueError(f"{file.name} lacks the columns {missing}")
            if duplicates := [name for name in schema if header.names.count(name) > 1]:
                raise ValueError(
                    f"{file.name} has the columns {duplicates} more than once"
                )

        positions = ", ".join(
            array_of(map(header.position, schema)) for header in headers
        )
        projection = ", ".join(
            f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(schema)
        )
        record = f"transform(array({split_csv_line('line', headers)}), cells -> struct({projection}))"
        # Inlining a single-element array stops the optimizer from re-splitting the line for each
        # filter and from pushing the field parsing down into every file scan.
        raw_df = with_sql_columns(
            lines_df, places=f"array({positions})[file_no]"
        ).selectExpr(
            "line_id",
            f"{array_of(file.year for file in self.files)}[file_no] AS survey_year",
            f"inline_outer({record})",
        )
        return with_sql_columns(
            raw_df,
            **{
                name: parse_as_type(name, data_type)
                for name, data_type in schema.items()
            },
        )

    def scan(self) -> tuple[list[Header], DataFrame]:
        """Return each file's header and all non-empty data lines as ``file_no, line_id, line``."""
        headers, file_dfs = [], []
        for file_no, (file, location) in enumerate(zip(self.files, self.locations())):
            header, lines_df = _scan_file(location, file.charset)
            headers.append(header)
            file_dfs.append(lines_df.selectExpr(f"{file_no} AS file_no", "*"))
        return headers, reduce(DataFrame.union, file_dfs).filter("line != ''")


def _scan_file(location: Location, charset: str) -> tuple[Header, DataFrame]:
    """Return a file's header and its data lines as ``line_id, line``."""
    parts = _list_part_files(location)
    splits_per_part = _MAX_SPLITS // (max(parts, default=0) + 1)

    def decode_with_line_ids(text_df: DataFrame, part_expr: str) -> DataFrame:
        line_id = _line_id_expr(part_expr, splits_per_part)
        line = decode_bytes("value", charset)
        return text_df.selectExpr(f"{line_id} AS line_id", f"{line} AS line")

    # Scan the first part separately so that the header is the only row with line_id 0.
    first_part = location / parts[min(parts)] if parts else location
    lines_df = decode_with_line_ids(
        location.spark.read.text(first_part.path), "0"
    ).filter("line_id > 0")
    if len(parts) > 1:
        is_later_part = col("_metadata.file_name") != parts[min(parts)]
        part_expr = (
            f"bigint(regexp_extract(_metadata.file_name, r'{_PART_NUMBER_PATTERN}'))"
        )
        lines_df = lines_df.union(
            decode_with_line_ids(
                location.spark.read.text(location.path).filter(is_later_part), part_expr
            )
        )
    return Header.parse(first_part.first_line(charset)), lines_df


def _list_part_files(location: Location) -> dict[int, str]:
    """Return part file names keyed by part number, or an empty dict for a single file."""
    if not location.is_folder():
        return {}
    names = location.children()
    parts = {
        int(match[1]): name
        for name in names
        if (match := _PART_NAME_PATTERN.fullmatch(name))
    }
    if not parts or len(parts) != len(names):
        raise ValueError(
            f"{location} must hold files named part-<number>, each number once"
        )
    return parts


def _line_id_expr(part_expr: str, splits_per_part: int) -> str:
    """Build SQL for an ID ordered by part file, then input split, then row within the split."""
    split_index = "_metadata.file_block_start div _metadata.file_block_length"
    # The last split may be very short, which inflates its quotient but still sorts it last.
    split_id = (
        f"{part_expr} * {splits_per_part} + least({split_index}, {splits_per_part - 1})"
    )
    row_index = f"monotonically_increasing_id() & {(1 << _ROW_BITS) - 1}"
    return f"shiftleft(bigint({split_id}), {_ROW_BITS}) + ({row_index})"
