"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from panelrisk.functions.sql import columns
from panelrisk.llm.frames import as_table, skew_join_summary
from panelrisk.storage import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. The iteration count is logarithmic in the number of
    nodes, even for a chain. Only aggregations and joins are used; no adjacency list is collected.
    """
    endpoint_cols = edges.columns
    pointers = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        pointers = as_table(pointers.filter("node > root").distinct(), "pointers")
        symmetric_edges = pointers.selectExpr(
            "stack(2, node, root, root, node) AS (node, other)"
        )
        agg_exprs = columns(root="least(min(other), node)", others="count(*)")
        neighbour_stats = materialize(symmetric_edges.groupBy("node").agg(*agg_exprs))
        # Converged when every component is a star: each node is a local minimum or has degree 1.
        if neighbour_stats.filter("root < node AND others > 1").isEmpty():
            return pointers
        # Large-star step: link each node's larger neighbours to the minimum of its neighbourhood.
        large_star_edges = symmetric_edges.filter("other > node").join(
            neighbour_stats, "node"
        )
        pointers = _small_star_step(
            large_star_edges.selectExpr("other AS node", "root")
        )


def _small_star_step(pointers: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_roots = pointers.groupBy("node").agg(F.min("root").alias("lowest"))
    return skew_join_summary(pointers, min_roots, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
