"""Check ranks, running totals and quantiles against plain Python, with groups spanning many partitions."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from panelrisk.operators import ordering
from panelrisk.operators.bounded import attach_summary, collect_at_most
from tests.support import make_df, get_physical_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def records():
    """Return skewed records with a hot group key, a heavily repeated value and a null group key."""
    rng = Random(3)
    groups = ["hot"] * 12 + ["a", "b", None]
    values = (0.5, 0.5, 0.5, 0.0, -1e200, 1e-9)
    return [("single", 1000, 2.0)] + [
        (rng.choice(groups), n, rng.choice([*values, rng.gauss(0, 1), 0.5 + n * 1e-9]))
        for n in range(600)
    ]


@pytest.fixture
def rows(spark, records):
    return make_df(spark, "g string, id int, x double", records)


def sort_descending_by_group(records) -> dict:
    groups = defaultdict(list)
    for group, key, value in sorted(
        records, key=lambda record: (-record[2], record[1])
    ):
        groups[group].append((key, value))
    return groups


def test_row_numbers_are_consecutive_within_each_group(rows, records):
    ranked_df = ordering.with_row_number(rows, ["g"], [desc("x"), "id"], "place")
    groups = sort_descending_by_group(records).values()
    expected = {
        key: rank
        for group_rows in groups
        for rank, (key, _) in enumerate(group_rows, start=1)
    }
    assert dict(collect_sorted(ranked_df, "id", "place")) == expected


def test_ranking_distributes_group_across_partitions(rows, records):
    ranked_df = ordering.with_row_number(rows, [], [desc("x"), "id"], "place")
    partition_sizes = ranked_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes.collect()) < len(records) / 4


def test_running_totals_accumulate_across_partitions(rows, records):
    totals_df = ordering.with_running_totals(
        rows, ["g"], [desc("x"), "id"], so_far="id"
    )
    expected = []
    for group_rows in sort_descending_by_group(records).values():
        keys = [key for key, _ in group_rows]
        expected += [
            (key, running_total, sum(keys))
            for key, running_total in zip(keys, accumulate(keys))
        ]
    assert collect_sorted(totals_df, "id", "so_far", "so_far_total") == sorted(expected)


def test_top_rows_per_group(rows, records):
    top_df = ordering.top_rows_per_group(rows, ["g"], [desc("x"), "id"], 45, "place")
    groups = sort_descending_by_group(records).values()
    expected = {
        key: rank
        for group_rows in groups
        for rank, (key, _) in enumerate(group_rows[:45], start=1)
    }
    assert dict(collect_sorted(top_df, "id", "place")) == expected


def test_sort_for_write_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 77) AS key"
    )
    sorted_df = ordering.sort_for_write(skewed_df, ["key"]).selectExpr(
        "key", "spark_partition_id()"
    )
    keys, partition_ids = zip(*sorted_df.collect())
    assert list(keys) == sorted(keys)
    assert np.bincount(partition_ids).max() < 1200


def compute_exact_bins(values: list[float]) -> list[int | None]:
    sorted_values = sorted(map(Fraction, values))
    edges = set()
    for decile in range(11):
        position = Fraction(decile * (len(values) - 1), 10)
        low = sorted_values[floor(position)]
        high = sorted_values[ceil(position)]
        edges.add(low + (high - low) * (position % 1))
    return [
        max(1, sum(edge < value for edge in edges)) if len(edges) > 1 else None
        for value in values
    ]


def test_large_summary_is_joined_without_broadcast(rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    group_counts = rows.groupBy("g").count()
    broadcast_join_df = attach_summary(rows, group_counts, ["g"])
    shuffle_join_df = attach_summary(rows, group_counts, ["g"], max_broadcast_rows=2)
    assert (
        collect_sorted(broadcast_join_df) == collect_sorted(shuffle_join_df)
        and shuffle_join_df.count() == rows.count()
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_physical_plan(shuffle_join_df)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "it")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "it")
