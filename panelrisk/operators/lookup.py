"""Salted joins between skewed data and lookup tables that are too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from panelrisk.functions.sql import columns, with_sql_columns

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
ROWS_PER_SALT = 50_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``lookup_df``, salting hot keys to distribute them across tasks.

    ``lookup_df`` must be unique on ``join_key``. A first pass over the key column finds the hot
    keys, whose lookup rows are replicated once per salt. All other keys join as usual.
    """
    salt_counts_df = df.groupBy(join_key).agg(
        *columns(_salts=f"ceil(count(*) / {rows_per_salt})")
    )
    hot_keys_df = broadcast(
        salt_counts_df.filter("_salts > 1")
        .orderBy(desc("_salts"), join_key)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = f"least(coalesce(_salts, 1), {MAX_SALTS})"
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_df = with_sql_columns(
        df.join(hot_keys_df, join_key, "left"),
        _salt=f"spark_partition_id() % {num_salts}",
    )
    replicated_df = with_sql_columns(
        lookup_df.join(hot_keys_df, join_key, "left"),
        _salt=f"explode(sequence(0, {num_salts} - 1))",
    )
    lookup_cols = [name for name in lookup_df.columns if name != join_key]
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").select(
        *df.columns, *lookup_cols
    )
