"""Tests for workspaces, keyed table upserts and the shared folder."""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from panelrisk.sources.keyed_table import KeyedTable
from panelrisk.storage import compute_content_digest, new_shared_path, shared_folder
from tests.odd_tables import NAMES, SPECIAL_CHARACTER_NAMES
from tests.support import read_csv_export, make_df, get_physical_plan, collect_sorted

# Characters used to generate synthetic strings for the export round-trip test.
SPECIAL_CHARACTERS = ' \t\r\n\\",#\0a\ufeff\u2028\U0001f393'


def get_scanned_versions(df: DataFrame) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def test_export_round_trips_special_characters(spark, workspace):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    texts += NAMES + SPECIAL_CHARACTER_NAMES
    df = make_df(spark, "id int, name string", enumerate(texts)).selectExpr(
        "*", "name AS again"
    )
    workspace.export("names", df, ["id"])
    reloaded_df = workspace.read_export("names", df.schema)
    assert collect_sorted(reloaded_df) == [
        (n, text or None, text or None) for n, text in enumerate(texts)
    ]


def test_export_writes_sorted_standard_csv_and_overwrites_previous(
    spark, workspace, many_tasks
):
    workspace.export("list", spark.range(1000), ["id"])
    records = list(enumerate(SPECIAL_CHARACTER_NAMES * 5))
    workspace.export(
        "list", make_df(spark, "id int, name string", records[::-1]), ["id"]
    )
    assert [
        (int(row["id"]), row["name"]) for row in read_csv_export(workspace, "list")
    ] == records


def test_upsert_replaces_by_key_without_affecting_earlier_reads(spark, workspace):
    table = workspace.keyed_table("t", ["k"])
    assert not table.exists()
    table.upsert(make_df(spark, "k int, v string", [(1, "z"), (2, "z")]))
    before_df = table.read()
    table.upsert(make_df(spark, "k int, v string", [(2, None), (3, "a")]))
    assert collect_sorted(table.read()) == [(1, "z"), (2, None), (3, "a")]
    assert collect_sorted(
        table.read(matching=make_df(spark, "k int", [(2,), (9,)]))
    ) == [(2, None)]
    assert collect_sorted(before_df) == [(1, "z"), (2, "z")]


def test_uncommitted_upsert_is_not_visible(spark, workspace):
    table = workspace.keyed_table("t", ["k"])
    table.upsert(make_df(spark, "k int, v string", [(1, "kept")]))
    uncommitted_df = make_df(spark, "k int, v string", [(1, "lost")])
    uncommitted_df.write.parquet(workspace.path("t/version=2"))
    table.upsert(make_df(spark, "k int, v string", [(2, "new")]))
    assert collect_sorted(table.read()) == [(1, "kept"), (2, "new")]


def test_snapshots_limit_versions_merged_on_read(spark, workspace):
    table = KeyedTable(workspace.location("t"), ["k"], max_versions=3)
    for i in range(4):
        table.upsert(make_df(spark, "k int, v int", [(-1, i), (i, i)]))
    assert collect_sorted(table.read()) == [(-1, 3), (0, 0), (1, 1), (2, 2), (3, 3)]
    assert (
        len(get_scanned_versions(table.read(matching=make_df(spark, "k int", [(-1,)]))))
        == 2
    )
    assert collect_sorted(spark.read.parquet(workspace.path("t/version=4")), "k") == [
        (-1,)
    ]


def test_key_lookup_pushes_down_filter_and_prunes_versions(spark, workspace, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    table = workspace.keyed_table("t", ["id", "survey_year"])
    for year in (2019, 2020, 2021):
        table.upsert(
            spark.range(1000).selectExpr("id", f"{year} AS survey_year", "-id AS v")
        )
    matched_df = table.read(
        matching=make_df(spark, "id bigint, survey_year int", [(7, 2020)])
    )
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(_part,", get_physical_plan(matched_df)
    )
    assert get_scanned_versions(matched_df) == {"version=2"} and collect_sorted(
        matched_df
    ) == [(7, 2020, -7)]


def test_digest_depends_on_content_and_ignores_row_order(spark):
    def compute_digest(*records: tuple) -> str:
        return compute_content_digest(make_df(spark, "a string, b string", records))

    row_a, row_b = ("x", None), (None, "x")
    assert compute_digest(row_a, row_b) == compute_digest(row_b, row_a)
    assert (
        len(
            {
                compute_digest(),
                compute_digest(row_a),
                compute_digest(row_b),
                compute_digest(row_a, row_a),
            }
        )
        == 4
    )


def test_new_shared_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_shared_path(spark, "job")
    second_path = new_shared_path(spark, "job")
    assert first_path != second_path and str(Path(first_path).parent) == spark.conf.get(
        "spark.checkpoint.dir"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
