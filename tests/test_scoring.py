"""Tests for how each task batches rows for model scoring."""

from __future__ import annotations

from types import SimpleNamespace

from panelrisk.models import trees


def test_tree_scoring_combines_arrow_batches_up_to_size_limit(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1024"})
    df = spark.range(70_000, numPartitions=1).selectExpr("double(id) AS x")
    stub_model = SimpleNamespace(
        features=["x"], margins=lambda matrix: matrix + len(matrix)
    )
    by_batch_size = (
        trees.with_scores(df, stub_model)
        .selectExpr("margin - x AS size")
        .groupBy("size")
    )
    assert dict(by_batch_size.count().collect()) == {65_536: 65_536, 4464: 4464}
