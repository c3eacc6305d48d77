"""Test the grouped prefix join against a brute-force comparison of all pairs."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from panelrisk.llm import jaccard
from panelrisk.llm.components import find_component_roots
from panelrisk.llm.shingles import JaccardSimilarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    collect_in_order,
    make_numbered_documents,
    prose,
    words,
)
from tests.support import make_df, collect_sorted

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force_components(
    texts: list[str | None], similarity: JaccardSimilarity
) -> list[tuple[int, int, int]]:
    def get_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - similarity.words + 1, 1) if tokens else 0)
        return {tuple(tokens[start : start + similarity.words]) for start in starts}

    shingle_sets, component_ids, link_counts = (
        list(map(get_shingles, texts)),
        list(range(len(texts))),
        [0] * len(texts),
    )
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= similarity.percent * len(
            set_a | set_b
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, shingle_sets), component_ids, link_counts))


@pytest.fixture(scope="module")
def texts():
    """Return clusters on both sides of the threshold, a transitive chain and heavy boilerplate."""
    random = Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "One two",
        "one\ttwo ",
        "É",
        "é",
        "a a a a a a a",
        "a " * 5,
    ]
    for n_words, cluster_size in ((12, 15), (60, 90), (300, 20), (2500, 4)):
        original, max_edits = prose(random, n_words), n_words // 25 + 1
        texts += [
            mutate_text(random, original, random.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    tokens = words(random, 400)
    footer = prose(random, 30)
    texts += [" ".join(tokens[start : start + 74]) for start in range(0, 330, 10)]
    texts += [
        " ".join([*words(random, random.randint(1, 12)), footer]) for _ in range(40)
    ]
    texts += [
        " ".join(random.choices("ab", k=random.randint(5, 60))) for _ in range(60)
    ]
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [
        (JaccardSimilarity(), 256),
        (JaccardSimilarity(), 8),
        (JaccardSimilarity(2, 40), 32),
        (JaccardSimilarity(3, 100), 32),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, texts, similarity, block_sets
):
    components_df = jaccard.with_components(
        make_numbered_documents(spark, texts), similarity, block_sets
    )
    assert collect_in_order(components_df, *RESULT_COLUMNS) == brute_force_components(
        texts, similarity
    )


def get_component_representatives(
    texts: list[str | None], similarity: JaccardSimilarity
) -> list[int]:
    return sorted(
        {
            component_id
            for _, component_id, _ in brute_force_components(texts, similarity)
        }
    )


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(JaccardSimilarity(), 4), (JaccardSimilarity(2, 40), 2)],
)
def test_preclustering_preserves_connected_components(
    spark, texts, similarity, block_sets, monkeypatch
):
    monkeypatch.setattr(jaccard, "_CROWDED_PARTS", 1)
    deduplicated_df = jaccard.drop_near_duplicates(
        make_numbered_documents(spark, texts), similarity, block_sets
    )
    assert collect_in_order(deduplicated_df, "doc_id") == get_component_representatives(
        texts, similarity
    )


def test_tile_count_is_linear_in_blocks_when_deduplicating_large_cluster(spark):
    tile_count = spark.sparkContext.accumulator(0)

    class TileCountingSimilarity(JaccardSimilarity):
        def link_tile(self, members):
            tile_count.add(1)
            return super().link_tile(members)

    original = prose(Random(3), 200)
    cluster_size = 1600
    block_sets = 16
    docs = make_numbered_documents(
        spark, [f"{original} copy{i}" for i in range(cluster_size)]
    )
    assert collect_in_order(
        jaccard.drop_near_duplicates(docs, TileCountingSimilarity(), block_sets),
        "doc_id",
    ) == [0]
    assert 0 < tile_count.value <= 2 * cluster_size // block_sets


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    distinct_words = [f"w{i}" for i in range(400_004)]
    texts = [
        " ".join(distinct_words[: size + 4]) for size in (400_000, 300_000, 224_999)
    ]
    actual = collect_in_order(
        jaccard.with_components(make_numbered_documents(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == [(400_000, 0, 1), (300_000, 0, 1), (224_999, 2, 0)]


def test_links_rows_by_text_despite_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (prose(Random(seed), 40) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a.upper()),
        (5, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c), (7, None), (7, None), (8, "")]
    components = collect_in_order(
        jaccard.with_components(make_documents(spark, rows)), "component_id", "n_links"
    )
    assert components == [
        *[(5, 3)] * 4,
        (5, 0),
        (None, 1),
        (None, 1),
        (7, 0),
        (7, 0),
        (8, 0),
    ]
    deduplicated = collect_in_order(
        jaccard.drop_near_duplicates(make_documents(spark, rows)), "doc_id", "text"
    )
    assert deduplicated == [
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (7, None),
        (7, None),
        (8, ""),
    ]


def test_finds_components_of_long_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (999, n) for n in range(500, 600)
    ]
    self_loops = [(7, 7), (800, 800)]
    roots_df = find_component_roots(make_df(spark, "a int, b int", edges + self_loops))
    # A size estimate that compounds across iterations would stall the planner on a longer chain.
    assert (
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20
    )
    roots = dict(collect_sorted(roots_df))
    assert roots == dict.fromkeys(range(1, 201), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
