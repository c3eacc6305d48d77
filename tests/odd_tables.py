"""Generate small input tables of edge-case rows. All names and invalid values are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from panelrisk.plans import directory, enrollment, finance
from panelrisk.plans.features import FEATURES
from panelrisk.plans.study import STUDY
from panelrisk.sources.tables import AMOUNT_COLUMNS, FLAG_COLUMNS, SCHEMAS, table_path

Tables = dict[str, list[dict]]

HOT_ID = 7
IDS = [-5, 0, 2**53 + 1, 2**63 - 1, *range(1, 45)]
INVALID_AMOUNTS = [
    None,
    "",
    "  ",
    ".",
    "-",
    "1d",
    "12f",
    "0x1F",
    "1,200",
    "NaN",
    "inf",
    "1e999",
    "\t5",
    "١٢",
]
NAMES = [
    None,
    "",
    " padded ",
    'Añejo, "Old" College',
    "back\\slash",
    "#1",
    "null",
    "x" * 80,
]
SPECIAL_CHARACTER_NAMES = [
    "e\u0301cole \U0001f393" * 12,
    "two\nlines",
    "cr\r\nlf",
    "bare\rreturn",
    '"',
    '""',
]
CLOSING_DATES = [
    None,
    "",
    " -2 ",
    "5/1/2019",
    "06/30/2023",
    "2/30/2020",
    " 1/1/2020",
    "1/1/9999",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write(output_dir: Path, tables: Tables) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), table_path(str(output_dir), name))
    return str(output_dir)


def generate_tables(seed: int = 1) -> Tables:
    random = Random(seed)
    tables = {
        "finance_filings": _random_survey_lines(random, _random_filing, per_year=1),
        "enrollment_counts": _random_survey_lines(
            random, _random_headcount, per_year=3
        ),
        "directory_current": [
            _listing(random, i) for i in IDS if random.random() < 0.8
        ],
        "directory_prior": [
            _listing(random, i) for i in [*IDS, 900] if random.random() < 0.8
        ],
        "outside_ratings": _random_ratings(random),
        "feature_catalog": [
            {
                "feature": name,
                "feature_no": n,
                "display_name": random.choice([None, f"it's ${n}"]),
            }
            for name, n in zip(FEATURES, random.sample(range(1, 38), 37))
        ],
        "model_nodes": random_trees(random, FEATURES[8:21], trees=6, depth=4),
        "orders": [_random_order(random) for _ in range(900)],
        "customer": [
            {
                "c_custkey": key,
                "c_mktsegment": random.choice(["HOUSEHOLD", "household", None]),
            }
            for key in range(40)
        ],
    }
    return (
        tables
        | _build_archive(random, tables)
        | {"directory_editions": _random_editions(random)}
    )


def _random_amount(random: Random) -> str | None:
    if random.random() < 0.25:
        return random.choice(INVALID_AMOUNTS)
    value = random.choice(
        [0, 100, -250, random.randint(1, 10**7), random.randint(1, 10**7)]
    )
    formats = ["{}", "{}", " {} ", "{:+}", "{:09}", "{}.5", "{}.", "{:.2E}"]
    return random.choice(formats).format(value)


def _random_filing(random: Random) -> dict:
    flags = ["R"] * 12 + ["A", "C", "P", "r", "R ", "", None]
    return {
        **{amount: _random_amount(random) for amount in AMOUNT_COLUMNS},
        **{flag: random.choice(flags) for flag in FLAG_COLUMNS.values()},
        "f2fha": random.choice([1, 2, None]),
    }


def _random_headcount(random: Random) -> dict:
    counts = [
        None,
        nan,
        inf,
        0.0,
        -3.0,
        100.0,
        *(float(random.randint(1, 900)) for _ in range(6)),
    ]
    return {
        "effylev": random.choice([1, 1, 2, 2, 4, 3, -2, None]),
        "efytotlt": random.choice(counts),
        "xeytotlt": random.choice(["R", "P", " r", None]),
    }


def _random_arrival_time(random: Random, year: int) -> datetime:
    """Return a timestamp up to three years after ``year``, at or just before a month boundary."""
    month_start = datetime(
        year + random.randint(1, 3), random.randint(1, 2), 1, tzinfo=UTC
    )
    return month_start - timedelta(microseconds=random.randint(0, 1))


def _random_survey_lines(random: Random, generate_fields, per_year: int) -> list[dict]:
    """Generate lines with gaps, null ids, duplicates, late arrivals and a hot key on a third of them."""
    start_years = [2014] * 5 + [2024]
    end_years = [2018, 2022, 2025, 2025]
    keys = [
        (unitid, year)
        for unitid in [*IDS, None]
        for year in range(random.choice(start_years), random.choice(end_years))
        for _ in range(per_year)
        if random.random() < 0.9
    ]
    keys += [(HOT_ID, random.choice(STUDY.years)) for _ in range(len(keys) // 2)]
    lines = [
        {
            "line_id": random.randrange(-(2**63), 2**63),
            "unitid": unitid,
            "survey_year": year,
            "received_at": _random_arrival_time(random, year),
            **generate_fields(random),
        }
        for unitid, year in keys
    ]
    lines += random.choices(lines, k=len(lines) // 10)
    random.shuffle(lines)
    return lines


def _listing(random: Random, unitid: int) -> dict:
    def sample_value(default, *alternatives):
        return (
            default
            if unitid == HOT_ID or random.random() < 0.8
            else random.choice(alternatives)
        )

    return {
        "unitid": unitid,
        "instnm": random.choice(NAMES + SPECIAL_CHARACTER_NAMES),
        "stabbr": sample_value("ZZ", None, "", " Q"),
        "control": sample_value(2, 1, 3, -3, None),
        "sector": sample_value(2, 5, 4, 99, None),
        "closedat": sample_value("-2", *CLOSING_DATES),
        "cyactive": sample_value(1, 3, None),
        "deathyr": sample_value(-2, 2019, None),
        "act": sample_value("A", "D ", None),
    }


def _random_editions(random: Random) -> list[dict]:
    """Generate slowly changing listings with gaps, early ends, duplicates and out-of-study years."""
    rows = []
    for unitid in IDS[:-4]:
        listing = _listing(random, unitid)
        for year in range(2013, random.choice([2014, 2019, 2023, 2025, 2026])):
            listing = _listing(random, unitid) if random.random() < 0.3 else listing
            rows += [listing | {"edition_year": year}] * random.choice(
                [0, 1, 1, 1, 1, 2]
            )
    random.shuffle(rows)
    return rows


def _random_ratings(random: Random) -> list[dict]:
    scores = [
        None,
        nan,
        -2.0,
        -0.005,
        0.0,
        0.0,
        0.0005,
        0.0625,
        0.25,
        0.5,
        0.75,
        1.0,
        1.01,
        inf,
    ]
    rows = [
        (
            unitid,
            year,
            random.choice([*scores, *(random.random() for _ in range(14))]),
            outcome,
        )
        for unitid in [*IDS, 901]
        for year in range(2016, 2020)
        for outcome in [random.choice([True, False, False, None])]
    ]
    rows += [(1, 2013, 0.4, True), (1, 2012, None, True)]
    rows += [(unitid, 2014, 0.3, unitid % 2 == 0) for unitid in IDS]
    rows += [(unitid, 2015, random.random(), False) for unitid in IDS]
    rows += [(unitid, 2024, random.random(), None) for unitid in IDS]
    return [dict(zip(SCHEMAS["outside_ratings"], row)) for row in rows]


def random_trees(random: Random, features, trees: int, depth: int) -> list[dict]:
    """Generate nodes of unbalanced trees with repeated features. The first tree is a single leaf."""
    nodes = []

    def build_subtree(tree_no: int, node_no: int, remaining_depth: int) -> int:
        is_leaf = remaining_depth == 0 or (node_no > 1 and random.random() < 0.25)
        children = () if is_leaf else (2 * node_no, 2 * node_no + 1)
        cover = sum(
            build_subtree(tree_no, child, remaining_depth - 1) for child in children
        ) or random.randint(1, 50)
        nodes.append(
            {
                "tree_no": tree_no,
                "node_no": node_no,
                "is_leaf": is_leaf,
                "feature": "" if is_leaf else random.choice(features),
                "threshold": random.uniform(-1, 1),
                "null_goes_left": random.random() < 0.5,
                "leaf_value": random.uniform(-1, 1) if is_leaf else 0.0,
                "cover": cover,
            }
        )
        return cover

    for tree_no in range(trees):
        build_subtree(3 * tree_no, 1, depth if tree_no else 0)
    return nodes


def _random_order(random: Random) -> dict:
    order_date = datetime(1995, 1, 1) + timedelta(days=random.randrange(2300))
    return {
        "o_custkey": random.choice([None, *range(90)]),
        "o_totalprice": random.choice(
            [None, nan, 0, -50, 100, 100, random.randint(1, 999)]
        ),
        "o_orderdate": order_date if random.random() < 0.95 else None,
    }


def _build_archive(random: Random, tables: Tables) -> Tables:
    """Serialize the survey rows as CSV files with schema drift, blank lines and truncated lines."""
    listings = tables["directory_current"] + tables["directory_prior"]
    sources = {
        "finance": (tables["finance_filings"], finance.FILE_SCHEMA),
        "enrollment": (tables["enrollment_counts"], enrollment.FILE_SCHEMA),
        "directory": (listings, directory.FILE_SCHEMA),
    }
    files, lines = [], []
    for file in STUDY.files:
        rows, schema = sources[file.survey]
        dropped_columns = (
            () if file.survey == "enrollment" else random.sample(list(schema)[1:], 1)
        )
        columns = [
            name for name in [*schema, "unwanted"] if name not in dropped_columns
        ]
        random.shuffle(columns)
        quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        header = _format_csv_line(
            [random.choice(["{}", " {}  "]).format(n.upper()) for n in columns], quoting
        )
        body = ["", "  ", ",", header]
        for row in rows:
            if row.get("survey_year", file.year) == file.year:
                format_id = random.choice(
                    ["{}"] * 9 + [" {}.0", "{}.5", "{}e19"]
                ).format
                cells = row | {
                    "unitid": format_id(row["unitid"]),
                    "instnm": random.choice(NAMES),
                }
                row_columns = columns if random.random() < 0.9 else columns[:2]
                body.append(
                    _format_csv_line([cells.get(name) for name in row_columns], quoting)
                )
        bom = "\ufeff" if file.encoding == "UTF-8" and file.year % 2 == 0 else ""
        encoded_header, *encoded_lines = (
            line.encode(file.encoding) for line in [bom + header, *body]
        )
        entry = (file.name, file.survey, file.year, file.encoding, encoded_header)
        files.append(dict(zip(SCHEMAS["survey_files"], entry)))
        lines += [
            {"file_name": file.name, "line_bytes": line} for line in encoded_lines
        ]
    lines.append({"file_name": "2020/unlisted.csv", "line_bytes": b"1,2,3"})
    random.shuffle(lines)
    line_ids = random.sample(range(-(10**6), 10**6), len(lines))
    return {
        "survey_files": files,
        "survey_lines": [
            line | {"line_id": line_id} for line, line_id in zip(lines, line_ids)
        ],
    }


def _format_csv_line(cells: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
    return buffer.getvalue()
