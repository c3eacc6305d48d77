"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles ordered by ascending frequency, two similar sets must share one of their first few
shingles, the *prefix*. Sets with the same size and prefix have the same candidates, so they are
filtered as one *group* and then verified individually (Bouros, Ge and Mamoulis, 2012). The steps:

1. Deduplicate identical texts into one shingle set.
2. Prune sets with enough unique shingles to fill a prefix, as they cannot match. Most are pruned.
3. Compute the prefixes of the remaining sets. Shingles unique to one set are omitted, so that
   near-duplicates with different typos can fall into the same group.
4. Pack groups that share a prefix shingle into bounded-size blocks, so that a large cluster of
   near-duplicates is spread over many tasks. Join the blocks on their prefixes and sizes.
5. For each block pair, or *tile*, filter group pairs, expand them and verify their members in one
   task. The task returns a spanning forest and link counts, never the matching pairs.
6. Merge the forests into connected components.

Counting links requires every tile of a cluster. Deduplication needs only the components, so it
first connects a large cluster using a few tiles, then compares it only with the sets outside it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    when,
)

from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.llm.arrays import to_list_array
from panelrisk.llm.components import find_component_roots
from panelrisk.llm.frames import (
    skew_join_summary,
    with_lookup_column,
    release_shuffles,
    unique_column_name,
    text_key,
)
from panelrisk.llm.shingles import JaccardSimilarity
from panelrisk.llm.texts import map_texts
from panelrisk.storage import materialize

# Target number of sets per block. Blocks hold fewer when sets exceed _BASELINE_SET_SIZE shingles.
SETS_PER_BLOCK = 256
_BASELINE_SET_SIZE = 1024
# Up to this many blocks per blocking key, comparing all pairs is cheaper than pre-connecting them.
_CROWDED_PARTS = 8
_HASH_BITS = 57
_PREFIX_EXPR = "slice(shared, 1, prefix_size)"
_LOAD_EXPR = f"sum(greatest(size / {_BASELINE_SET_SIZE}, 1))"

LinkSearch = Callable[[DataFrame, DataFrame, JaccardSimilarity, int], DataFrame]


def with_components(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` to rows of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the
    number of other rows similar to it. Rows are linked by text only: duplicate rows link to each
    other, but sharing an id does not create a link. ``component_id`` is null only if every id in
    the component is null. A text that is null or has no words has no links.
    """
    lookup_col = unique_column_name(docs, "found")
    clusters = _cluster_texts(docs, similarity, block_sets, _find_all_links)
    lookup = clusters.select("key", struct("size", "keeper.doc_id", "links"))
    size, min_doc_id, links = (
        col(lookup_col)[field] for field in ("size", "doc_id", "links")
    )
    component_id = when(size > 0, min_doc_id).otherwise(col("doc_id"))
    return (
        with_lookup_column(docs, text_key(), lookup, lookup_col)
        .withColumns(
            {"n_shingles": size, "component_id": component_id, "n_links": links}
        )
        .drop(lookup_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per component of ``with_components``, the one with the smallest id.

    Ties are broken by a hash of the text. Rows without words are all kept.
    """
    canonical_col = unique_column_name(docs, "keeper")
    linked = _cluster_texts(docs, similarity, block_sets, _find_spanning_links).filter(
        "links > 0"
    )
    annotated = with_lookup_column(
        docs, text_key(), linked.select("key", "keeper"), canonical_col
    )
    canonical_id = col(canonical_col)["doc_id"]
    canonical_key = col(canonical_col)["key"]
    canonical_docs = annotated.filter(
        canonical_id.eqNullSafe(col("doc_id")) & (canonical_key == text_key())
    )
    return (
        annotated.filter(col(canonical_col).isNull())
        .union(canonical_docs.dropDuplicates([canonical_col]))
        .drop(canonical_col)
    )


def _cluster_texts(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    block_sets: int,
    find_links: LinkSearch,
) -> DataFrame:
    """Return each distinct text's ``key``, ``size``, ``links`` and canonical row (``keeper``)."""
    docs = docs.select("doc_id", "text")
    sets = materialize(_distinct_sets(docs, similarity))
    annotated = with_lookup_column(
        docs, text_key(), _filter_candidate_sets(docs, sets, similarity), "set_id"
    )
    candidate_docs = materialize(
        annotated.filter("set_id IS NOT NULL").dropDuplicates(["set_id"])
    )
    release_shuffles(docs.sparkSession)
    grouped = materialize(
        _group_sets(_explode_shingles(candidate_docs, similarity), similarity)
    )
    forests = find_links(grouped, sets, similarity, block_sets)
    sets = with_sql_columns(sets, own="struct(doc_id IS NULL AS unnamed, doc_id, key)")
    linked = materialize(
        forests.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(
            find_component_roots(forests.select("set_id", "reached")),
            expr("set_id = node"),
            "left",
        )
        .join(sets, "set_id")
        .selectExpr("set_id", "links", "own", "coalesce(root, set_id) AS root")
    )
    canonical_docs = linked.groupBy("root").agg(F.min("own").alias("keeper"))
    clustered = skew_join_summary(linked.drop("own"), canonical_docs, "root")
    return sets.join(clustered, "set_id", "left").selectExpr(
        "key",
        "size",
        "if(size > 0, copies - 1, 0) + coalesce(links, 0) AS links",
        "coalesce(keeper, own) AS keeper",
    )


def _distinct_sets(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(similarity.shingle_sets(texts)[0]))

    size = map_texts("text", count_shingles, "bigint")
    return (
        docs.select("doc_id", text_key().alias("key"), size.alias("size"))
        .groupBy("key", "size")
        .agg(*columns(copies="count(*)", doc_id="min(doc_id)"))
        .withColumn("set_id", monotonically_increasing_id())
    )


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Filter out the sets that provably have enough unique shingles to fill their prefix.

    The check samples a share of the hash range twice the prefix fraction and truncates hashes to
    48 bits. Both optimisations are safe: at worst a set is not pruned and goes through the join.
    """
    sample_percent = min(2 * (100 - similarity.percent), 100) or 1

    def sample_shingles(texts: pa.Array) -> pa.Array:
        offsets, shingles = similarity.shingle_sets(texts)
        sample_indices = np.flatnonzero(
            (shingles & 0xFFFF) * 100 < sample_percent << 16
        )
        return to_list_array(
            np.searchsorted(sample_indices, offsets),
            (shingles[sample_indices] >> 16) & ((1 << 48) - 1),
        )

    sampled_shingles = map_texts("text", sample_shingles, "array<bigint>")
    unique_counts = (
        docs.select(
            text_key()["high"].alias("owner"), sampled_shingles.alias("shingles")
        )
        .selectExpr("owner", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*columns(owner="min(owner)", last_owner="max(owner)"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )
    # ``owner`` is only half of the text key. If two texts collide on it, its count is unreliable.
    sets_per_owner = count("*").over(Window.partitionBy("owner"))
    return (
        with_sql_columns(sets.filter("size > 0"), owner="key.high")
        .withColumn("namesakes", sets_per_owner)
        .join(unique_counts, "owner", "left")
        .filter(
            f"namesakes > 1 OR coalesce(private, 0) < {similarity.prefix_size('size')}"
        )
        .select("key", "set_id")
    )


def _explode_shingles(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return one row of ``set_id``, ``size`` and ``shingle`` per shingle of each text."""
    shingles = map_texts(
        "text",
        lambda batch: to_list_array(*similarity.shingle_sets(batch)),
        "array<bigint>",
    )
    return (
        texts.select("set_id", shingles.alias("shingles"))
        .withColumn("size", F.size("shingles").cast("bigint"))
        .selectExpr("set_id", "size", "explode(shingles) AS shingle")
    )


def _group_sets(shingles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each set's sorted ``shared`` shingles, ``prefix_size``, ``group`` and ``home``.

    The top bits of each shingle hash are replaced by its log frequency, so a numeric sort puts rare
    shingles first. ``home`` is the blocking key: the first prefix shingle that is about as frequent
    as the most frequent one. Most near-duplicates share it, and it only affects block assignment.
    """
    shared_counts = (
        shingles.groupBy("shingle").agg(count("*").alias("uses")).filter("uses > 1")
    )
    sort_key_expr = (
        f"floor(log2(uses)) << {_HASH_BITS} | shingle & {(1 << _HASH_BITS) - 1}"
    )
    sorted_sets = (
        skew_join_summary(shingles, shared_counts, "shingle")
        .groupBy("set_id", "size")
        .agg(*columns(shared=f"sort_array(collect_list({sort_key_expr}))"))
    )
    # Shingles unique to a set sort first, so they count against its prefix length.
    prefix_size_expr = f"int({similarity.prefix_size('size')} - size + size(shared))"
    is_frequent_expr = (
        f"(s >> {_HASH_BITS}) + 1 >= (element_at(shared, prefix_size) >> {_HASH_BITS})"
    )
    return with_sql_columns(
        with_sql_columns(sorted_sets, prefix_size=prefix_size_expr).filter(
            "prefix_size > 0"
        ),
        group=f"xxhash64(size, {_PREFIX_EXPR})",
        home=f"filter({_PREFIX_EXPR}, s -> {is_frequent_expr})[0]",
    )


def _find_all_links(
    grouped: DataFrame, sets: DataFrame, similarity: JaccardSimilarity, block_sets: int
) -> DataFrame:
    """Return the spanning forests of all candidate tiles, counting each link once per endpoint."""
    blocks = _assign_blocks(with_sql_columns(grouped, connected="false"), block_sets)
    return _build_spanning_forests(
        grouped, sets, blocks, _candidates(grouped, blocks, similarity), similarity
    )


def _find_spanning_links(
    grouped: DataFrame, sets: DataFrame, similarity: JaccardSimilarity, block_sets: int
) -> DataFrame:
    """Return spanning forests with the same components as ``_find_all_links``.

    The link counts only indicate whether a set has any link. The blocks of a skewed blocking key
    are first compared along a binary tree, one tile per block. A large component found this way
    gets its own blocking key, within which further links cannot change the result.
    """
    blocks = _assign_blocks(with_sql_columns(grouped, connected="false"), block_sets)
    skewed_blocks = blocks.filter(col("parts") > _CROWDED_PARTS)
    if skewed_blocks.isEmpty():
        return _build_spanning_forests(
            grouped, sets, blocks, _candidates(grouped, blocks, similarity), similarity
        )
    parent_block = col("block").withField("part", expr("block.part DIV 2"))
    initial_forests = _build_spanning_forests(
        grouped,
        sets,
        skewed_blocks,
        skewed_blocks.select(parent_block, "block"),
        similarity,
    )
    blocks = _assign_blocks(
        _regroup_by_component(grouped, initial_forests, block_sets), block_sets
    )
    block_pairs = _find_unresolved_block_pairs(
        materialize(_build_postings(grouped, blocks)), similarity
    )
    return initial_forests.union(
        _build_spanning_forests(grouped, sets, blocks, block_pairs, similarity)
    )


def _regroup_by_component(
    grouped: DataFrame, forests: DataFrame, block_sets: int
) -> DataFrame:
    """Flag components that fill at least a block as ``connected``, with their root as ``home``."""
    members = (
        grouped.select("set_id", "size", "home")
        .join(
            find_component_roots(forests.select("set_id", "reached")),
            expr("set_id = node"),
            "left",
        )
        .withColumn("root", coalesce("root", "set_id"))
    )
    components = members.groupBy("root").agg(
        *columns(connected=f"{_LOAD_EXPR} >= {block_sets}")
    )
    return with_sql_columns(
        skew_join_summary(members, components, "root"), home="if(connected, root, home)"
    )


def _candidates(
    grouped: DataFrame, blocks: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the candidate block pairs, including each block paired with itself."""
    postings = _build_postings(grouped, blocks)
    return _find_candidate_block_pairs(postings, postings, similarity).union(
        blocks.select("block", "block")
    )


def _find_unresolved_block_pairs(
    postings: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return candidate block pairs without generating any within a ``connected`` component."""
    unconnected = postings.filter("NOT block.connected")
    connected = postings.filter("block.connected")
    targets = with_sql_columns(connected, host="block.home")
    probes = connected.join(targets.select("shingle", "host").distinct(), "shingle")
    return (
        _find_candidate_block_pairs(unconnected, postings, similarity)
        .union(
            _find_candidate_block_pairs(
                probes.filter("block.home < host"), targets, similarity, "host"
            )
        )
        .union(unconnected.select("block", "block"))
    )


def _assign_blocks(keyed_sets: DataFrame, block_sets: int) -> DataFrame:
    """Assign each set a ``block`` by hashing it into one of the ``parts`` of its blocking key."""
    block_counts = keyed_sets.groupBy("connected", "home").agg(
        *columns(parts=f"ceil({_LOAD_EXPR} / {block_sets})")
    )
    block_expr = (
        "struct(connected, home, pmod(xxhash64(set_id), parts) AS part) AS block"
    )
    return materialize(
        skew_join_summary(keyed_sets, block_counts, "connected", "home").selectExpr(
            "set_id", "parts", block_expr
        )
    )


def _build_postings(grouped: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build an inverted index from prefix ``shingle`` to ``block``, with min and max set sizes."""
    return (
        grouped.selectExpr("set_id", "size", f"{_PREFIX_EXPR} AS prefix")
        .join(blocks, "set_id")
        .selectExpr("block", "size", "explode(prefix) AS shingle")
        .groupBy("shingle", "block")
        .agg(*columns(least="min(size)", most="max(size)"))
    )


def _find_candidate_block_pairs(
    left: DataFrame, right: DataFrame, similarity: JaccardSimilarity, *join_keys: str
) -> DataFrame:
    """Return ascending block pairs that share a shingle and ``join_keys`` and pass the size filter."""
    pair_filter = f"""
        a.block < b.block
        AND 100 * a.most >= {similarity.percent} * b.least
        AND 100 * b.most >= {similarity.percent} * a.least
    """
    joined = left.alias("a").join(right.alias("b"), ["shingle", *join_keys])
    return joined.filter(pair_filter).selectExpr("a.block AS one", "b.block AS other")


def _build_spanning_forests(
    grouped: DataFrame,
    sets: DataFrame,
    blocks: DataFrame,
    block_pairs: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Apply ``JaccardSimilarity.link_tile`` to each distinct block pair."""
    tiles = (
        block_pairs.toDF("one", "other")
        .distinct()
        .selectExpr(
            "struct(one, other) AS tile", "stack(2, 0, one, 1, other) AS (side, block)"
        )
        .filter("side = 0 OR tile.one != tile.other")
    )
    tile_assignments = (
        blocks.join(tiles, "block")
        .join(sets, "set_id")
        .groupBy("set_id")
        .agg(expr("collect_list(struct(tile, side, copies))"))
    )
    return materialize(
        with_lookup_column(grouped, col("set_id"), tile_assignments, "seats")
        .select("set_id", "group", "size", "prefix_size", "shared", inline("seats"))
        .groupBy("tile")
        .applyInArrow(
            lambda members: similarity.link_tile(members),
            "set_id bigint, reached bigint, links bigint",
        )
    )
