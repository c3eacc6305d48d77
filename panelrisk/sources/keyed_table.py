"""Merge-on-read upserts on plain Parquet.

An upsert writes only the incoming rows to a new ``version=<n>`` directory, then commits by writing
a manifest. Readers resolve each key to the latest committed version that contains it. Files are
immutable, so partial writes are invisible, retries are idempotent, and a DataFrame from ``read``
is a stable snapshot. Concurrent writers to the same table are not supported.

Keys are assigned to logical partitions (*parts*) by period and hash bucket. Files are sorted by
partition, and the manifest lists the active partitions of each version. Key lookups therefore
prune unrelated versions and use Parquet statistics to skip the pages of other partitions. Only
partitions that change are compacted.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelrisk.functions.sql import with_sql_columns, is_in
from panelrisk.operators.bounded import collect_at_most
from panelrisk.operators.reshape import last_row_per_key
from panelrisk.storage import Location

VERSION, PART = "version", "_part"
MANIFEST = "_committed.json"
NUM_BUCKETS = 64
MAX_PARTS = 100_000


class _Manifest(NamedTuple):
    version: int
    schema: StructType | None
    parts: dict[int, set[int]]


class KeyedTable:
    """A versioned Parquet table with one row per non-null key.

    The first key column determines the hash bucket, and ``period`` optionally names another,
    integer key column to partition by. A partition is compacted into a new version once it spans
    ``max_versions`` versions. Directories not listed in the latest manifest can be cleaned up by a
    retention policy.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        period: str | None = None,
        max_versions: int = 32,
    ):
        self.location = location
        self.keys = list(keys)
        self.max_versions = max_versions
        self._part = f"bigint({period or 0}) * {NUM_BUCKETS} + pmod(hash(string({keys[0]})), {NUM_BUCKETS})"

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return self._manifest().version

    def exists(self) -> bool:
        return self.version() > 0

    def read(
        self, matching: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``.

        If given, ``matching`` filters the rows with a semi join. It must consist of key columns,
        including the first key and the period column.
        """
        manifest = self._manifest(version)
        if not manifest.version:
            raise FileNotFoundError(f"nothing has been stored in {self.location}")
        target_parts = None if matching is None else self._parts_of(matching)
        return self._merged(manifest, target_parts, matching)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Keys in ``df`` must be unique."""
        manifest = self._commit(df, self._manifest().parts)
        version_counts = Counter(
            part for parts in manifest.parts.values() for part in parts
        )
        if parts_to_compact := {
            part for part, count in version_counts.items() if count >= self.max_versions
        }:
            retained_parts = {
                version: parts - parts_to_compact
                for version, parts in manifest.parts.items()
            }
            self._commit(self._merged(manifest, parts_to_compact), retained_parts)

    def _merged(
        self,
        manifest: _Manifest,
        target_parts: set[int] | None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        scans = [
            self._scan(version, manifest.schema).filter(
                is_in(PART, sorted(parts_to_scan))
            )
            for version, parts in manifest.parts.items()
            if (
                parts_to_scan := parts if target_parts is None else parts & target_parts
            )
        ]
        df = reduce(
            DataFrame.union,
            scans or [self._scan(manifest.version, manifest.schema).limit(0)],
        )
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
            if len(matching.columns) < len(self.keys):
                # A partial join key may be skewed. AQE splits a skewed join only before a shuffle.
                df = df.repartition(*self.keys)
        if len(scans) > 1:
            df = last_row_per_key(df.drop(PART), self.keys, [VERSION])
        return df.select(*manifest.schema.names)

    def _scan(self, version: int, schema: StructType) -> DataFrame:
        reader = self.location.spark.read.schema(
            StructType([*schema]).add(PART, "long")
        )
        return with_sql_columns(
            reader.parquet(self._folder(version).path), **{VERSION: str(version)}
        )

    def _parts_of(self, df: DataFrame) -> set[int]:
        parts = df.selectExpr(self._part).dropna().distinct()
        return {
            part for (part,) in collect_at_most(parts, MAX_PARTS, "the list of parts")
        }

    def _versions(self) -> list[int]:
        return sorted(
            int(name.removeprefix(f"{VERSION}=")) for name in self.location.children()
        )

    def _folder(self, version: int) -> Location:
        return self.location / f"{VERSION}={version}"

    def _commit(self, df: DataFrame, retained_parts: dict[int, set[int]]) -> _Manifest:
        version = max(self._versions(), default=0) + 1
        version_dir = self._folder(version)
        with_sql_columns(df, **{PART: self._part}).sortWithinPartitions(
            PART
        ).write.parquet(version_dir.path)
        parts_by_version = retained_parts | {
            version: self._parts_of(self._scan(version, df.schema))
        }
        entries = [
            [entry_version, sorted(parts)]
            for entry_version, parts in parts_by_version.items()
            if parts
        ]
        (version_dir / "_draft").write_line(
            json.dumps([df.schema.jsonValue(), entries])
        )
        (version_dir / "_draft").move_to(version_dir / MANIFEST)
        return _Manifest(version, df.schema, parts_by_version)

    def _manifest(self, as_of_version: int | None = None) -> _Manifest:
        for version in reversed(self._versions()):
            manifest_file = self._folder(version) / MANIFEST
            if (
                as_of_version is None or version <= as_of_version
            ) and manifest_file.exists():
                schema, entries = json.loads(manifest_file.text())
                parts_by_version = {
                    entry_version: set(parts) for entry_version, parts in entries
                }
                return _Manifest(version, StructType.fromJson(schema), parts_by_version)
        return _Manifest(0, None, {})
