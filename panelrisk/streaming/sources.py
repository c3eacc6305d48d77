"""Streaming Parquet sources with declared schemas."""

from __future__ import annotations

import json
import uuid
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from panelrisk.sources.tables import SCHEMAS, to_ddl, read_table
from panelrisk.sources.workspace import Workspace
from panelrisk.storage import Location

_SOURCES_MANIFEST = "_sources.json"


def watch_folder(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they land in a directory, using the named input table's schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_table(
    workspace: Workspace, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, for example to backfill past years.

    Each call copies the table's new files to a landing directory, split to fill ``num_batches``
    batches, so a resumed stream receives only the added data. As in Spark's file source, files are
    tracked by path and must be immutable. Small files need no copy: use ``watch_folder`` instead.
    """
    landing_dir = workspace.location(f"landing/{table_name}")
    source_df = read_table(workspace.spark, data_dir, table_name)
    manifests = (
        json.loads((landing_dir / load / _SOURCES_MANIFEST).text())
        for load in landing_dir.children()
    )
    new_files = sorted(set(source_df.inputFiles()).difference(*manifests))
    if new_files or not landing_dir.children():
        new_df = workspace.spark.read.schema(source_df.schema).parquet(
            *map(unquote, new_files)
        )
        _commit_load(
            new_df,
            new_files,
            workspace.location(f"_staging/{uuid.uuid4().hex}"),
            num_batches,
        ).move_to(landing_dir / f"load-{len(landing_dir.children()):06}")
    num_files = len((landing_dir / landing_dir.children()[-1]).children())
    return watch_folder(
        workspace.spark,
        f"{landing_dir}/*",
        table_name,
        max(round(num_files / num_batches), 1),
    )


def _commit_load(
    df: DataFrame, source_files: list[str], staging_dir: Location, num_batches: int
) -> Location:
    """Stage a load with its source file manifest so that a single rename commits both."""
    df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).parquet(
        staging_dir.path
    )
    (staging_dir / _SOURCES_MANIFEST).write_line(json.dumps(source_files))
    return staging_dir
