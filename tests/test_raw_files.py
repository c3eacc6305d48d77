"""Tests for reading and restoring raw CSV files, using synthetic names and malformed lines."""

from __future__ import annotations

from pathlib import Path

import pytest

from panelrisk.jobs import panels
from panelrisk.sources.archive import Archive
from panelrisk.sources.raw_files import RawFolder, SurveyFile
from tests import odd_tables
from tests.support import collect_sorted, stored

SCHEMA = {"unitid": "bigint", "name": "string", "amount": "double"}


def make_raw_folder(spark, root: Path, contents: dict[SurveyFile, bytes]) -> RawFolder:
    for file, content in contents.items():
        (root / file.name).parent.mkdir(parents=True, exist_ok=True)
        (root / file.name).write_bytes(content)
    return RawFolder(spark, str(root), list(contents))


def test_columns_are_matched_by_name_in_any_encoding(spark, tmp_path):
    name = ' Año "I", II '
    quoted_name = '" Año ""I"", II "'
    old_csv = f"AMOUNT ,NAME,UNITID\r\n5,{quoted_name},1\r\n"
    new_csv = f'"UNITID",EXTRA, Name\n2.0,x,{quoted_name}'
    contents = {
        SurveyFile("2014/a.csv", "s", 2014, "latin-1"): old_csv.encode("latin-1"),
        SurveyFile("2024/b.csv", "s", 2024, "utf-8-sig"): new_csv.encode("utf-8-sig"),
    }
    df = (
        make_raw_folder(spark, tmp_path / "with space", contents)
        .read(SCHEMA)
        .drop("line_id")
    )
    assert collect_sorted(df) == [(2014, 1, name, 5.0), (2024, 2, name, None)]


def test_every_non_empty_line_is_a_row(spark, tmp_path):
    header = b"unitid,name,amount"
    lines = [header, b"", b" ", b'3,""', b"#4,\\,.", header, b"5,a\xffb"]
    raw_folder = make_raw_folder(
        spark, tmp_path, {SurveyFile("1/a.csv", "s", 1): b"\n".join(lines)}
    )
    assert [row[2:] for row in collect_sorted(raw_folder.read(SCHEMA))] == [
        (None, None, None),
        (3, None, None),
        (None, "\\", None),
        (None, "name", None),
        (5, "a\N{REPLACEMENT CHARACTER}b", None),
    ]


def test_line_ids_preserve_file_order_across_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    content = "\n".join(["unitid", *map(str, range(3000))]).encode()
    df = make_raw_folder(
        spark, tmp_path, {SurveyFile("1/a.csv", "s", 1): content}
    ).read(SCHEMA)
    assert df.rdd.getNumPartitions() > 10
    assert [unitid for _, unitid in collect_sorted(df, "line_id", "unitid")] == list(
        range(3000)
    )
    assert df.select("line_id").distinct().count() == 3000


def test_missing_files_and_columns_raise_errors(spark, tmp_path, workspace):
    file = SurveyFile("2020/effy2020.csv", "enrollment", 2020)
    with pytest.raises(FileNotFoundError, match="effy2020"):
        panels.ingest_enrollment_files(
            RawFolder(spark, str(tmp_path), [file]), workspace
        )
    raw_folder = make_raw_folder(
        spark, tmp_path, {file: b"UNITID,EFFYLEV,EFYTOTLT\n1,1,5"}
    )
    with pytest.raises(ValueError, match="xeytotlt"):
        panels.ingest_enrollment_files(raw_folder, workspace)


def test_duplicate_columns_raise_only_when_selected(spark, tmp_path):
    raw_folder = make_raw_folder(
        spark, tmp_path, {SurveyFile("1/a.csv", "s", 1): b"NAME,name ,UNITID\na,b,1"}
    )
    assert collect_sorted(raw_folder.read({"unitid": "bigint"}), "unitid") == [(1,)]
    with pytest.raises(ValueError, match="more than once"):
        raw_folder.read(SCHEMA)


def test_restored_files_match_archive_and_preserve_line_order(
    spark, odd_data, tmp_path, many_tasks, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    raw_folder = Archive(spark, odd_data, ["directory"]).restore(str(tmp_path))
    headers = stored("survey_files", odd_data).set_index("file_name").header_bytes
    lines_by_file = (
        stored("survey_lines", odd_data).sort_values("line_id").groupby("file_name")
    )
    scanned_rows = collect_sorted(raw_folder.scan()[1])
    for file_index, file in enumerate(raw_folder.files):
        lines = list(lines_by_file.get_group(file.name).line_bytes)
        part_files = sorted(Path(raw_folder.root.path, file.name).glob("part-*"))
        assert len(part_files) > 1
        expected_bytes = b"\n".join([headers[file.name], *lines, b""])
        assert b"".join(map(Path.read_bytes, part_files)) == expected_bytes
        expected_lines = [line.decode(file.encoding) for line in lines if line]
        assert [
            line for index, _, line in scanned_rows if index == file_index
        ] == expected_lines


def test_archive_restore_rejects_path_traversal(spark, tmp_path):
    entry = {
        "file_name": "../a.csv",
        "text_encoding": "UTF-8",
        "header_bytes": b"unitid",
    }
    data_dir = odd_tables.write(tmp_path, {"survey_files": [entry], "survey_lines": []})
    with pytest.raises(ValueError, match="outside the raw folder"):
        Archive(spark, data_dir).restore(str(tmp_path / "raw"))
