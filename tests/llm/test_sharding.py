"""Test sharding by balanced label propagation."""

from __future__ import annotations

from itertools import combinations
from random import Random
from zlib import crc32

import pandas as pd
import pytest

from panelrisk.llm import queries, sharding
from tests.llm.corpus import make_documents, make_numbered_documents
from tests.support import make_df, collect_sorted, stored


def assert_balanced_and_contiguous(sharded_df: pd.DataFrame, n_shards: int) -> None:
    sizes = sharded_df.shard.value_counts().reindex(range(n_shards), fill_value=0)
    assert sizes.sum() == len(sharded_df) and sizes.max() - sizes.min() <= 1
    for _, shard_rows in sharded_df.groupby("shard"):
        assert sorted(shard_rows.slot) == list(range(len(shard_rows)))


def test_manifest_colocates_duplicates_in_balanced_shards(spark, sample_data):
    manifest = queries.document_shards(spark, sample_data).toPandas()
    sharded_df = manifest.merge(
        stored("documents", sample_data), validate="1:1", how="outer"
    )
    assert_balanced_and_contiguous(sharded_df, 40)
    assert set(sharded_df.groupby("text").shard.nunique()) == {1}
    assert list(sharded_df["size"]) == [
        len(text.encode()) + 16 for text in sharded_df.text
    ]
    assert list(sharded_df.text_crc32) == [
        crc32(text.encode()) for text in sharded_df.text
    ]
    assert set(sharded_df.law) == {"rows"} and sharded_df.grown_shard.isna().all()


def test_splits_skewed_group_and_colocates_small_groups(spark, many_tasks):
    rows = [(None, "hot")] * 200 + [(i, f"group {i % 100}") for i in range(300)]
    rows += [(1, None)] * 50 + [(2, "")] + [(3, "long " * 500_000)] * 2
    sharded_df = sharding.assign_shards(make_documents(spark, rows), 8).toPandas()
    assert sorted(sharded_df.n) == list(range(len(rows)))
    assert_balanced_and_contiguous(sharded_df, 8)
    shards_per_text = sharded_df.groupby("text").shard.nunique()
    assert (
        shards_per_text["hot"] >= 3 and (shards_per_text.drop("hot") == 1).mean() > 0.9
    )


def test_swaps_reduce_edge_cut_when_shards_are_full(spark):
    nodes = Random(3).sample(range(1, 241), 240)
    cliques = [nodes[start : start + 6] for start in range(0, 240, 6)]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)]
    labels = sharding.propagate_labels(
        make_df(spark, "a int, b int, w int", edges), [60] * 4
    )
    shard_by_node = dict(collect_sorted(labels))
    assert sorted(shard_by_node.values()) == sorted([0, 1, 2, 3] * 60)
    initial_cut = sum(src % 4 != dst % 4 for src, dst, _ in edges)
    assert (
        sum(shard_by_node[src] != shard_by_node[dst] for src, dst, _ in edges)
        < initial_cut / 3
    )


def test_shards_are_written_in_slot_order_and_do_not_depend_on_partitioning(
    spark, tmp_path
):
    docs = make_numbered_documents(spark, [f"text {i % 20}" for i in range(50)])
    sharded_df = sharding.assign_shards(docs, 3)
    assert collect_sorted(sharded_df) == collect_sorted(
        sharding.assign_shards(docs.coalesce(1), 3)
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=0").glob("part-*"))
    assert list(pd.concat(map(pd.read_parquet, part_files)).slot) == list(range(17))


def test_allows_more_shards_than_rows_and_rejects_zero_shards(spark):
    docs = make_numbered_documents(spark, ["same"] * 3)
    assert_balanced_and_contiguous(
        sharding.assign_shards(docs, 5, sweeps=2).toPandas(), 5
    )
    with pytest.raises(ValueError, match="number of shards"):
        sharding.assign_shards(docs, 0)


def test_tasks_per_iteration_do_not_scale_with_shuffle_partitions(
    spark, many_tasks, configure
):
    # The skewed group is larger than a shard, so it never converges and every iteration runs.
    docs = make_numbered_documents(
        spark, ["hot"] * 150 + [f"text {i % 70}" for i in range(150)]
    )
    expected = collect_sorted(sharding.assign_shards(docs, 8, sweeps=3))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    n_partitions = 12 * sc.defaultParallelism
    configure({"spark.sql.shuffle.partitions": str(n_partitions)})
    sc.setLocalProperty("spark.jobGroup.id", "sharding")
    try:
        assert collect_sorted(sharding.assign_shards(docs, 8, sweeps=3)) == expected
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("sharding"))
    stages = filter(
        None, map(tracker.getStageInfo, {s for job in jobs for s in job.stageIds})
    )
    assert 0 < sum(stage.numCompletedTasks > n_partitions / 2 for stage in stages) <= 16
