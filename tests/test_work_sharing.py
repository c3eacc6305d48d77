"""Tests for how training and feature attribution are partitioned across tasks."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from panelrisk.models import blocks as blocks_module
from panelrisk.models import explanation, trees
from panelrisk.models.blocks import TrainingBlocks, TrainingSet
from panelrisk.operators.folds import FINAL_FIT, FOLDS
from panelrisk.plans import watchlists
from panelrisk.queries.inputs import Inputs


def make_numbered_training_set(spark, num_rows: int) -> TrainingSet:
    df = spark.range(num_rows).selectExpr(
        "id", "int(id % 5) AS fold", "1D AS x", "0 AS label"
    )
    return TrainingSet(df, ["id"], ["x"], "label")


def test_single_partition_cohort_uses_all_cores_for_attribution(
    spark, odd_data, monkeypatch
):
    inputs = Inputs(spark, odd_data)
    partition_counts = []
    scored_df = trees.with_scores(inputs.matrix([2019]), inputs.supplied_model())
    scored_df = scored_df.selectExpr("*", "raw_score AS risk_score").coalesce(1)

    def spy_with_attributions(df, ensemble):
        partition_counts.append(df.rdd.getNumPartitions())
        return explanation.with_attributions(df, ensemble)

    monkeypatch.setattr(watchlists, "with_attributions", spy_with_attributions)
    model = inputs.supplied_model()
    catalog = inputs.catalog()
    watchlists.build_explained_watchlists(scored_df, model, catalog, inputs.register())
    assert partition_counts == [spark.sparkContext.defaultParallelism]


def test_each_fit_receives_whole_blocks_of_its_training_rows(spark, monkeypatch):
    training_set = make_numbered_training_set(spark, 1000)
    fits = [FINAL_FIT, *FOLDS]
    block_counts = []
    original_repartition = blocks_module._one_task_per_part
    monkeypatch.setattr(
        blocks_module,
        "_one_task_per_part",
        lambda df, *args: block_counts.append(df.count())
        or original_repartition(df, *args),
    )
    blocks = TrainingBlocks.pack(
        replace(training_set, features=["id"]),
        dict.fromkeys(fits, 1000),
        250,
        lambda fit, matrix, _: {"ids": matrix[:, 0].tolist()},
        blocks_per_task=2,
    )
    assert block_counts == [len(fits) * blocks.per_fit]
    ids_by_fit = blocks.aggregate(
        lambda _, block: block, lambda _, total: sorted(total["ids"])
    )
    assert ids_by_fit == {fit: [n for n in range(1000) if n % 5 != fit] for fit in fits}
