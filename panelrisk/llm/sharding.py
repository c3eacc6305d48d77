"""Assign rows to equal-sized shards, co-locating linked rows with balanced label propagation.

Rows are initially assigned round-robin. In each iteration, a linked row proposes a move to the
shard that holds most of its neighbours. Each pair of shards swaps as many rows as both propose, and
further moves are accepted while the target has capacity (after Ugander and Backstrom, 2013).
Unlinked rows fill the remaining capacity. Only built-in Spark SQL is used.

An iteration runs many short stages over a few numbers per row, so the task count is derived from
the row count. The session's shuffle partitions are sized for full texts, and scheduling that many
tasks would cost more than the work itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from panelrisk.functions.sql import array_of, columns, with_sql_columns
from panelrisk.llm.frames import as_table, skew_join_summary
from panelrisk.operators.bounded import attach_summary, collect_at_most
from panelrisk.operators.ordering import with_row_number
from panelrisk.storage import materialize

# The move quotas have one row per pair of shards and are computed in a single task.
MAX_SHARDS = 2048
PROPAGATION_ITERATIONS = 6
_GROUP_WEIGHT = 1024
_ROWS_PER_TASK = 500_000
_MOVE_KEYS = ("shard", "target")


def assign_shards(
    df: DataFrame,
    num_shards: int,
    link_by: Sequence[str] = ("text",),
    id_column: str = "doc_id",
    sweeps: int = PROPAGATION_ITERATIONS,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index in its shard.

    Shard sizes differ by at most one row. Rows are linked if they have the same non-null value in
    any ``link_by`` column; a group larger than a shard is split. Within a shard, rows are shuffled
    by hash. Rows with null or duplicate ids are assigned slots like any other row.
    """
    if not 0 < num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS:,}")
    keys = [when(col(name).isNotNull(), xxhash64(lit(name), name)) for name in link_by]
    packed = df.select(
        struct("*").alias("row"),
        array(*keys).cast("array<bigint>").alias("keys"),
        xxhash64(id_column, *keys).alias("draw"),
        spark_partition_id().alias("origin"),
    )
    num_tasks = _choose_num_tasks(df)
    nodes = with_row_number(packed, [], ["draw", "origin"], "node", num_tasks)
    capacities = _compute_shard_capacities(nodes.count(), num_shards)
    node_keys = nodes.select("node", "keys").coalesce(num_tasks)
    labels = propagate_labels(
        _build_group_links(node_keys, num_tasks), capacities, sweeps
    )
    unlinked = (
        node_keys.select("node").join(labels, "node", "left_anti").coalesce(num_tasks)
    )
    assigned = labels.union(
        _assign_unlinked_nodes(unlinked, labels, capacities, num_tasks)
    )
    numbered = nodes.join(
        with_row_number(assigned, ["shard"], ["node"], "place", num_tasks), "node"
    )
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("place") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write assigned rows to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def propagate_labels(
    links: DataFrame, capacities: Sequence[int], sweeps: int = PROPAGATION_ITERATIONS
) -> DataFrame:
    """Return the ``shard`` of each ``node`` in ``links``, an edge list with integer weights.

    Nodes are numbered from 1. Their initial round-robin assignment must fit the capacities.
    """
    both_directions = "stack(2, one, two, two, one) AS (node, other)"
    edges = materialize(
        links.toDF("one", "two", "weight").selectExpr(both_directions, "weight")
    )
    num_tasks = _choose_num_tasks(edges)
    edges = edges.coalesce(num_tasks)
    labels = with_sql_columns(
        edges.select("node").distinct(), shard=f"int((node - 1) % {len(capacities)})"
    )
    for iteration in range(sweeps):
        stored_labels = as_table(labels.coalesce(num_tasks), "labels")
        proposals = materialize(
            _propose_moves(edges, stored_labels, iteration, num_tasks)
        )
        labels = proposals.select("node", "shard")
        if proposals.filter("restless").isEmpty():
            break
        moves = with_row_number(
            proposals.filter("gain > 0"),
            _MOVE_KEYS,
            [desc("gain"), "node"],
            "n",
            num_tasks,
        )
        with_quotas = attach_summary(
            moves, _compute_move_quotas(proposals, capacities), _MOVE_KEYS
        )
        labels = with_quotas.selectExpr(
            "node", "if(n <= quota, target, shard) AS shard"
        ).union(proposals.filter("gain <= 0").select("node", "shard"))
    return materialize(labels)


def _compute_shard_capacities(num_rows: int, num_shards: int) -> list[int]:
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _choose_num_tasks(df: DataFrame) -> int:
    """Use one task per core, or more if tasks would exceed ``_ROWS_PER_TASK`` rows."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, ceil(df.count() / _ROWS_PER_TASK))


def _build_group_links(nodes: DataFrame, num_tasks: int) -> DataFrame:
    """Build a star graph per group, with similar total weights so large groups cannot dominate."""
    members = nodes.selectExpr("node", "explode(array_compact(keys)) AS key")
    groups = members.groupBy("key").agg(
        *columns(hub="min(node)", others="count(*) - 1")
    )
    linked_groups = groups.filter("others > 0").coalesce(num_tasks)
    spokes = (
        skew_join_summary(members, linked_groups, "key")
        .filter("node != hub")
        .coalesce(num_tasks)
    )
    return spokes.selectExpr("node", "hub", f"ceil({_GROUP_WEIGHT} / others)")


def _propose_moves(
    edges: DataFrame, labels: DataFrame, iteration: int, num_tasks: int
) -> DataFrame:
    """Return each node's ``shard``, best ``target`` and the edge weight ``gain`` from moving there.

    Two neighbours that move to each other's shard would only oscillate. To prevent this, nodes move
    towards lower node ids in even iterations and higher ids in odd ones. ``restless`` flags nodes
    that would gain from a move in either direction.
    """
    is_eligible = "other > node" if iteration % 2 else "other < node"
    neighbours = edges.join(
        labels.withColumnRenamed("node", "other"), "other"
    ).coalesce(num_tasks)
    shard_weights = (
        neighbours.selectExpr(
            "node", "shard", "weight", f"{is_eligible} AS leads", "false AS home"
        )
        .union(labels.selectExpr("node", "shard", "0", "false", "true"))
        .groupBy("node", "shard")
        .agg(*columns(pull="sum(weight)", leads="bool_or(leads)", home="bool_or(home)"))
        .coalesce(num_tasks)
    )
    candidate = f"struct(pull, hash(shard, {iteration}) AS draw, shard)"
    best_moves = shard_weights.groupBy("node").agg(
        *columns(
            shard="max(if(home, shard, NULL))",
            held="max(if(home, pull, NULL))",
            strongest="max(pull)",
            offer=f"max(if(leads, {candidate}, NULL))",
        )
    )
    return best_moves.coalesce(num_tasks).selectExpr(
        "node",
        "shard",
        "offer.shard AS target",
        "coalesce(offer.pull - held, 0) AS gain",
        "strongest > held AS restless",
    )


def _compute_move_quotas(proposals: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Compute each ``shard`` to ``target`` move quota: all swaps plus a share of spare capacity."""
    # Rows with a null shard count the nodes currently assigned to the target.
    shard_pairs = proposals.selectExpr(
        "stack(2, NULL, shard, shard, if(gain > 0, target, NULL)) AS (shard, target)"
    )
    flows = (
        shard_pairs.filter("target IS NOT NULL")
        .groupBy("shard", "target")
        .count()
        .repartition(1)
    )
    pair_window = "OVER (PARTITION BY sort_array(array(shard, target)))"
    flows = with_sql_columns(
        flows, swaps=f"if(count(*) {pair_window} = 2, min(count) {pair_window}, 0)"
    )
    flows = with_sql_columns(flows, rest="if(shard IS NULL, 0, count - swaps)")
    current_size = "sum(if(shard IS NULL, count, 0)) OVER (PARTITION BY target)"
    flows = with_sql_columns(
        flows,
        room=f"{array_of(capacities)}[target] - {current_size}",
        asked="greatest(sum(rest) OVER (PARTITION BY target), 1)",
        so_far="sum(rest) OVER (PARTITION BY target ORDER BY shard)",
    )
    capacity_share = (
        "floor(room * (so_far / asked)) - floor(room * ((so_far - rest) / asked))"
    )
    return flows.filter("shard IS NOT NULL").select(
        "shard",
        "target",
        *columns(quota=f"swaps + if(asked <= room, rest, {capacity_share})"),
    )


def _assign_unlinked_nodes(
    unlinked: DataFrame, labels: DataFrame, capacities: Sequence[int], num_tasks: int
) -> DataFrame:
    """Fill each shard's remaining capacity with unlinked nodes."""
    counts = labels.groupBy("shard").count().coalesce(num_tasks)
    shard_sizes = dict(collect_at_most(counts, MAX_SHARDS, "the list of shards"))
    free_slots = (
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    )
    shard = f"size(filter({array_of(accumulate(free_slots))}, last -> last < place))"
    return with_row_number(unlinked, [], ["node"], "place", num_tasks).select(
        "node", *columns(shard=shard)
    )
