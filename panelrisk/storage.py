"""Helpers for paths on any Spark-configured file system and for the shared working directory."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property, reduce
from hashlib import sha256

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json, xxhash64

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A local, HDFS or object store path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, skipping hidden ones as Spark does."""
        if not self.is_folder():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def fingerprint(self) -> list[int] | None:
        """Return the byte size, file count and modification time, or None for a missing path."""
        if not self.exists():
            return None
        # Object stores have no modification time for directories, so use the _SUCCESS marker's.
        marker = self / "_SUCCESS"
        mtime_source = marker if self.is_folder() and marker.exists() else self
        summary = self._files.getContentSummary(self._path)
        mtime = self._files.getFileStatus(mtime_source._path).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), mtime]

    def first_line(self, encoding: str = "UTF-8") -> str:
        """Read the first line of a text file, without the line terminator."""
        stream_reader = self._java("java.io.InputStreamReader")(
            self._files.open(self._path), encoding
        )
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            return reader.readLine() or ""

    def text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode("utf-8-sig")

    def write_line(self, line: str) -> None:
        """Create or overwrite this file with a single line of UTF-8 text."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(f"{line}\n".encode())

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        # Spark creates this root under spark.local.dir and removes it when the session ends.
        folder = f"{SparkFiles.getRootDirectory()}/panelrisk"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def compute_content_digest(*dfs: DataFrame) -> str:
    """Compute a short content hash of the DataFrames in one scan, independent of row order."""
    hash_dfs = (df.select(xxhash64(to_json(struct("*"))).alias("hash")) for df in dfs)
    totals = (
        reduce(DataFrame.union, hash_dfs)
        .selectExpr("count(*)", "sum(hash::DECIMAL(20))")
        .first()
    )
    return sha256(repr(tuple(totals)).encode()).hexdigest()[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
