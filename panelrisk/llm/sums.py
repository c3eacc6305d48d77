"""Element-wise summation of fixed-size NumPy arrays across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from panelrisk.llm.arrays import to_list_array, release_memory
from panelrisk.llm.texts import iter_slices, to_valid_utf8

_LEAST_TASK_BYTES = 16 << 20
_MOST_TASK_BYTES = 128 << 20
_CHUNK_SIZE = 1 << 13


def coalesce_text_partitions(docs: DataFrame) -> DataFrame:
    """Select ``text`` and coalesce to one partition per core, subject to 16-128 MB per partition.

    Each ``sum_over_tasks`` task shuffles a full array regardless of its input size. Coalescing keeps
    the shuffle proportional to the text size rather than the number of input files or partitions.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_cores, total_bytes // _LEAST_TASK_BYTES),
        ceil(total_bytes / _MOST_TASK_BYTES),
        1,
    )
    return docs.select("text").coalesce(num_tasks)


def sum_over_tasks(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each task's rows, batched by ``text`` size, and sum the results.

    The arrays are split into chunks that are summed in parallel, so only the total is collected.
    """
    offsets = np.append(np.arange(0, size, _CHUNK_SIZE), size)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = aggregate_fn(
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        )
        release_memory()
        yield pa.record_batch(
            {
                "start": offsets[:-1],
                "own": to_list_array(offsets, partial_sum.astype("f4")),
            }
        )

    sums = (
        df.withColumn("text", to_valid_utf8("text"))
        .mapInArrow(aggregate_partition, "start bigint, own array<float>")
        .groupBy("start")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("own")))).alias("total")
        )
        .toArrow()
        .sort_by("start")
    )
    return pc.list_flatten(sums["total"]).to_numpy() if len(sums) else np.zeros(size)
