"""Tests for distributed training of boosted trees and networks on synthetic data with a known signal."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelrisk.models import trees
from panelrisk.models import blocks as blocks_module
from panelrisk.models.blocks import FAN_IN, TrainingBlocks, TrainingSet
from panelrisk.operators.folds import FINAL_FIT

FEATURES = ("signal", "telling_null", "noise", "constant", "never_known")


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Generate data where exit probability increases with ``signal`` and when ``telling_null`` is missing."""
    rng, num_rows = np.random.default_rng(7), 1200
    signal = rng.normal(size=num_rows)
    is_missing = rng.random(num_rows) < 0.2
    return pd.DataFrame(
        {
            "id": np.arange(num_rows),
            "fold": np.arange(num_rows, dtype=np.int32) % 3,
            "signal": signal * 1e6,
            "telling_null": np.where(is_missing, np.nan, rng.normal(size=num_rows)),
            "noise": rng.integers(0, 4, num_rows).astype(float),
            "constant": 1.0,
            "never_known": np.nan,
            "label": np.int32(
                rng.logistic(size=num_rows) < 2 * signal + 3 * is_missing - 3.5
            ),
        }
    )


def make_training_set(spark, pdf: pd.DataFrame) -> TrainingSet:
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    return TrainingSet(spark.createDataFrame(table), ["id"], FEATURES, "label")


def trees_to_lists(ensemble: trees.Ensemble) -> list:
    return [tree.tolist() for tree in ensemble.trees]


def test_multilevel_aggregation_counts_each_block_once(spark, planted):
    training_set = make_training_set(spark, planted)
    blocks = TrainingBlocks.pack(
        training_set,
        {0: 800, FINAL_FIT: 1200},
        70,
        lambda fit, _, labels: {"y": labels},
    )
    assert blocks.tasks > FAN_IN
    totals = blocks.aggregate(
        lambda fit, block: {
            "rows": len(block["y"]),
            "ones": block["y"].sum(),
            "blocks": 1,
        },
        lambda fit, total: tuple(total.values()),
    )
    assert totals == {
        0: (800, planted.query("fold != 0").label.sum(), blocks.per_fit),
        FINAL_FIT: (1200, planted.label.sum(), blocks.per_fit),
    }


def test_each_task_emits_one_partial_sum_regardless_of_block_count(
    spark, planted, monkeypatch
):
    training_set = make_training_set(spark, planted)
    row_counts = []
    num_cores = spark.sparkContext.defaultParallelism
    block_sets = [
        TrainingBlocks.pack(
            training_set,
            {FINAL_FIT: 1200},
            1200,
            lambda fit, _, y: {"y": y},
            1000,
            per_task * num_cores,
        )
        for per_task in (1, 8)
    ]
    original_repartition = blocks_module._one_task_per_part
    monkeypatch.setattr(
        blocks_module,
        "_one_task_per_part",
        lambda df, *args: row_counts.append(df.count())
        or original_repartition(df, *args),
    )
    for blocks in block_sets:
        totals = blocks.aggregate(
            lambda _, block: {"rows": len(block["y"])}, lambda _, sums: sums
        )
        assert totals == {FINAL_FIT: {"rows": 1200}}
    assert (
        row_counts[: len(row_counts) // 2] == row_counts[len(row_counts) // 2 :]
        and max(row_counts, default=1) == num_cores
    )
