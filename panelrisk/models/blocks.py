"""Data-parallel training over rows packed into blocks of bounded size.

Each pass computes statistics for every block using its fit's current model. Each task pre-aggregates
its blocks, so shuffle size scales with the number of tasks rather than blocks. The partial sums are
combined by tree aggregation, and the final task computes the model update from the total. All fits
of a cross-validation share each pass. Blocks are checkpointed and tasks are stateless, so losing an
executor only requires retrying its running tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from panelrisk.functions.sql import array_of, with_sql_columns, is_in
from panelrisk.models.scoring import feature_array, to_matrix
from panelrisk.storage import materialize

Arrays = dict[Any, np.ndarray]
Finalizer = Callable[[int, Arrays], Any]

# Maximum number of partial aggregates merged by one reduce task.
FAN_IN = 8

_SCHEMA = StructType(
    [
        StructField("fit", IntegerType()),
        StructField("part", IntegerType()),
        StructField("payload", BinaryType()),
    ]
)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows with a ``fold``, unique ``keys``, double ``features`` and a 0/1 ``label``."""

    rows: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    label: str


def cores_per_fit(data: TrainingSet, fits: int, core_share: float = 1.0) -> int:
    """Return the number of concurrent tasks per fit, given a fraction of the cluster's cores."""
    num_cores = ceil(
        data.rows.sparkSession.sparkContext.defaultParallelism * core_share
    )
    return max(num_cores // fits, 1)


def _serialize_payload(fit: int, part: int, payload: Any) -> pa.RecordBatch:
    ids = [pa.array([value], pa.int32()) for value in (fit, part)]
    return pa.record_batch(
        [*ids, pa.array([pickle.dumps(payload)])], ["fit", "part", "payload"]
    )


def _deserialize_payloads(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, Any]]:
    for batch in batches:
        for fit, part, payload in zip(*batch.columns):
            yield fit.as_py(), part.as_py(), pickle.loads(payload.as_buffer())


def _one_task_per_part(
    rows: DataFrame, fits: Sequence[int], parts: int, part: str
) -> DataFrame:
    partition_id = (
        f"int((array_position({array_of(fits)}, fit) - 1) * {parts} + {part})"
    )
    return rows.repartitionById(len(fits) * parts, expr(partition_id))


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``block`` into one batch per block."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=-1))
        return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    for _, block_chunks in groupby(chunks, lambda chunk: chunk["block"][0].as_py()):
        yield pa.concat_batches(list(block_chunks))


@dataclass(frozen=True)
class TrainingBlocks:
    """Training data for several fits, each with ``per_fit`` blocks across ``tasks`` partitions."""

    stored: DataFrame
    fits: Sequence[int]
    per_fit: int
    tasks: int

    @classmethod
    def pack(
        cls,
        data: TrainingSet,
        rows_per_fit: Mapping[int, int],
        rows_per_block: int,
        prepare_fn: Callable[[int, np.ndarray, np.ndarray], Arrays],
        blocks_per_task: int = 1,
        min_blocks: int = 1,
        core_share: float = 1.0,
    ) -> TrainingBlocks:
        """Hash-partition rows by key and build each block with ``prepare_fn(fit, matrix, labels)``.

        Block contents and row order depend only on the keys, not on the storage layout. A task gets
        up to ``blocks_per_task`` blocks, or fewer if cores would otherwise be idle. Each row is
        shuffled once, however many fits train on it; prepared blocks are then repartitioned by fit.
        """
        fits = sorted(rows_per_fit)
        num_features = len(data.features)
        blocks_per_fit = max(
            ceil(max(rows_per_fit.values()) / rows_per_block), min_blocks
        )
        num_cores = cores_per_fit(data, len(fits), core_share)
        num_tasks = max(
            ceil(blocks_per_fit / blocks_per_task), min(num_cores, blocks_per_fit)
        )
        rows = data.rows.filter("fold IS NOT NULL").select(
            *data.keys,
            "fold",
            expr(
                f"int(pmod(xxhash64({', '.join(data.keys)}), {blocks_per_fit})) AS block"
            ),
            expr(f"{data.label} AS label"),
            feature_array(data.rows, data.features).alias("features"),
        )

        def pack_partition(batches):
            for block in _rebatch_by_block(batches):
                matrix = to_matrix(block["features"], num_features)
                block_id = block["block"][0].as_py()
                for fit in fits:
                    if (train_mask := block["fold"].to_numpy() != fit).any():
                        labels = block["label"].filter(train_mask).to_numpy()
                        yield _serialize_payload(
                            fit, block_id, prepare_fn(fit, matrix[train_mask], labels)
                        )

        partitioned = rows.repartitionById(
            min(blocks_per_fit, len(fits) * num_tasks), col("block")
        )
        ordered = partitioned.sortWithinPartitions("block", *data.keys)
        packed = ordered.mapInArrow(pack_partition, _SCHEMA)
        part_expr = f"part % {num_tasks}"
        blocks = _one_task_per_part(
            packed, fits, num_tasks, part_expr
        ).sortWithinPartitions("part")
        return cls(
            materialize(with_sql_columns(blocks, part=part_expr)),
            fits,
            blocks_per_fit,
            num_tasks,
        )

    @contextmanager
    def cached(self) -> Iterator[TrainingBlocks]:
        """Cache the blocks on the executors, for short passes where remote reads would dominate."""
        self.stored.persist()
        try:
            yield self
        finally:
            self.stored.unpersist()

    def rewrite(self, transform_fn: Callable[[int, Arrays], Arrays]) -> TrainingBlocks:
        """Return new blocks by applying ``transform_fn(fit, block)`` to each block."""

        def transform_partition(batches):
            for fit, part, block in _deserialize_payloads(batches):
                yield _serialize_payload(fit, part, transform_fn(fit, block))

        return replace(
            self,
            stored=materialize(self.stored.mapInArrow(transform_partition, _SCHEMA)),
        )

    def aggregate(
        self,
        map_fn: Callable[[int, Arrays], Arrays],
        finalizer: Finalizer,
        fits: Sequence[int] | None = None,
    ) -> dict[int, Any]:
        """Sum ``map_fn(fit, block)`` in one pass and return ``finalizer(fit, total)`` per fit."""
        parts, num_tasks = self.stored, self.tasks
        if fits is not None:
            parts = parts.filter(is_in("fit", fits))
        parts = parts.mapInArrow(
            _make_block_aggregator(map_fn, finalizer if num_tasks == 1 else None),
            _SCHEMA,
        )
        while num_tasks > 1:
            num_tasks = ceil(num_tasks / FAN_IN)
            shuffled = _one_task_per_part(
                parts, self.fits, num_tasks, f"part div {FAN_IN}"
            )
            parts = shuffled.mapInArrow(
                _make_reducer(finalizer if num_tasks == 1 else None), _SCHEMA
            )
        return {row.fit: pickle.loads(row.payload) for row in parts.collect()}


def _make_block_aggregator(
    map_fn: Callable[[int, Arrays], Arrays], finalizer: Finalizer | None
):
    def aggregate_partition(batches):
        block_stats = (
            (fit, part, map_fn(fit, block))
            for fit, part, block in _deserialize_payloads(batches)
        )
        return _sum_entries(block_stats, finalizer)

    return aggregate_partition


def _make_reducer(finalizer: Finalizer | None):
    def reduce_partition(batches):
        # Sum in part order rather than arrival order to keep the result deterministic.
        parts = sorted(_deserialize_payloads(batches), key=lambda entry: entry[1])
        return _sum_entries(
            ((fit, part // FAN_IN, arrays) for fit, part, arrays in parts), finalizer
        )

    return reduce_partition


def _sum_entries(
    entries: Iterable[tuple[int, int, Arrays]], finalizer: Finalizer | None
) -> Iterator[pa.RecordBatch]:
    """Sum a task's entries, which share a fit and part, into one row. Yield nothing if empty."""
    total: Arrays = {}
    for fit, part, arrays in entries:
        for key, values in arrays.items():
            total[key] = total[key] + values if key in total else values
    if total:
        yield _serialize_payload(
            fit, part, finalizer(fit, total) if finalizer else total
        )
