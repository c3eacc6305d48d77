"""DataFrame helpers for adding result columns to inputs with arbitrary schemas."""

from __future__ import annotations

import gc
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, to_json, xxhash64

from panelrisk.storage import materialize, new_shared_path

MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64

# Py4J notifies the JVM of garbage-collected Python references once per second.
_RELEASE_DELAY_SECONDS = 1.5


def text_key(text: Column | str = "text") -> Column:
    """Return a 128-bit text hash. Unlike an id, it is never null and is effectively unique per text."""
    return F.struct(xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low"))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_cols = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_cols:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns."""
    temp_col = unique_column_name(rows, "fields")
    with_struct = rows.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files that are no longer referenced by any DataFrame.

    Spark removes them after a garbage collection, which it otherwise triggers only every 30 minutes.
    """
    gc.collect()
    time.sleep(_RELEASE_DELAY_SECONDS)
    spark._jvm.System.gc()


def as_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write iteration state to shared storage and read it back with accurate size statistics.

    A checkpoint would keep the planner's size estimate, which every join multiplies. Its digit
    count would grow exponentially across iterations, until planning takes longer than execution.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def skew_join_summary(rows: DataFrame, summary: DataFrame, *keys: str) -> DataFrame:
    """Inner-join ``rows`` to an aggregate on its grouping keys, allowing skewed keys to be split.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. An aggregate does not, unless it is materialized first.
    """
    return rows.join(materialize(summary), list(keys))


def with_lookup_column(
    rows: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Left-join a lookup table and add its value as column ``name``, or null if there is no match.

    ``table`` must have two columns: a unique key and a value. It is materialized, then broadcast
    to avoid shuffling ``rows`` if its estimated size is at most ``MAX_BROADCAST_BYTES``. Otherwise
    both sides are shuffled, and AQE splits skewed partitions.
    """
    left_key = unique_column_name(rows, "wanted")
    right_key = unique_column_name(rows, "offered")
    table = materialize(table.toDF("key", "value"))
    size_bytes = table.agg(
        F.sum(octet_length(to_json(F.struct("*"))) + _ROW_BYTES)
    ).first()[0]
    table = table.toDF(right_key, name)
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        table = broadcast(table)
    keyed = rows.withColumn(left_key, key)
    return keyed.join(table, col(left_key) == col(right_key), "left").drop(
        left_key, right_key
    )
