"""Test each pipeline stage, from raw documents to token ids, against its own input."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pandas as pd
import pytest

import corpus_pipeline
from panelrisk.llm import bpe
from panelrisk.llm.tables import SCHEMAS, get_rank_file_path
from panelrisk.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    make_numbered_documents,
    prose,
    with_passthrough_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted, stored


@pytest.fixture(scope="module")
def stages(spark, sample_data, tmp_path_factory):
    """Return the input and output of each stage, indexed by ``doc_id``."""
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.run(spark, sample_data, str(output_dir))
    tables = [
        stored("documents", sample_data),
        *map(pd.read_parquet, sorted(output_dir.iterdir())),
    ]
    io_pairs = pairwise(table.set_index("doc_id").sort_index() for table in tables)
    return {
        name: pair
        for (name, _), pair in zip(corpus_pipeline.STAGES, io_pairs, strict=True)
    }


def test_stages_preserve_columns_and_most_documents(stages):
    for input_df, output_df in list(stages.values())[:-1]:
        assert (
            list(output_df.columns) == list(input_df.columns)
            and output_df.index.isin(input_df.index).all()
        )
        assert len(output_df) > 0.8 * len(input_df)
    input_df, output_df = stages["language_id"]
    assert len(output_df) > 0.99 * len(input_df)


def test_line_dedup_keeps_each_boilerplate_line_in_one_document(stages):
    input_df, output_df = stages["line_dedup"]
    counts_before, counts_after = (
        Counter(line for text in texts for line in set(text.split("\n")))
        for texts in (set(input_df.text), output_df.text)
    )
    recurring_lines = [line for line, count in counts_before.items() if count >= 5]
    assert recurring_lines and {counts_after[line] for line in recurring_lines} == {1}
    assert list(output_df.n_chars) == list(output_df.text.str.len())


def test_jaccard_dedup_keeps_first_of_duplicate_texts(stages):
    input_df, output_df = stages["jaccard_dedup"]
    assert input_df.text.duplicated().any()
    assert output_df.index.isin(input_df.drop_duplicates("text").index).all()
    assert len(output_df) < input_df.text.nunique()


def test_decontamination_drops_documents_containing_benchmark_items(
    stages, sample_data
):
    benchmark_items = list(stored("benchmark", sample_data).text)
    input_df, output_df = stages["decontamination"]
    contaminated_ids = input_df.index[
        [any(item in text for item in benchmark_items) for text in input_df.text]
    ]
    assert len(contaminated_ids) and not output_df.index.isin(contaminated_ids).any()
    assert len(input_df) - len(output_df) < 1.2 * len(contaminated_ids)


def test_token_ids_decode_to_input_texts(stages):
    tokens = bpe.Vocabulary.read(get_rank_file_path()).tokens.to_pylist()
    input_df, encoded_df = stages["byte_bpe"]
    decoded_texts = [
        b"".join(tokens[rank] for rank in ids).decode() for ids in encoded_df.token_ids
    ]
    assert decoded_texts == list(input_df.text)
    assert encoded_df.round_trips.all()


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_rows_and_conflicting_column_names(spark, tmp_path, is_empty):
    random, data_dir = Random(1), str(tmp_path)
    item, repeated_text, unique_text, long_text = (
        prose(random, size) for size in (30, 200, 50, 200_000)
    )
    rows = [
        (2, repeated_text),
        (2, repeated_text),
        (None, repeated_text),
        (3, mutate_text(random, repeated_text, 1)),
        (None, unique_text),
    ]
    rows += [
        (4, long_text),
        (5, f"{prose(random, 40)} {item}"),
        *((6, t) for t in EDGE_CASE_TEXTS[:4]),
    ]
    benchmark = make_df(spark, SCHEMAS["benchmark"], [] if is_empty else [(1, item)])
    benchmark.write.parquet(table_path(data_dir, "benchmark"))
    docs = make_df(
        spark, SCHEMAS["documents"], [] if is_empty else [(*row, "aa") for row in rows]
    )
    extra_columns = ["score", "doc", "contaminated", "n_dropped_lines"]
    docs = with_passthrough_columns(docs, extra_columns)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    expected = (
        [] if is_empty else [(2, repeated_text), (4, long_text), (None, unique_text)]
    )
    assert collect_sorted(docs, "doc_id", "text", *extra_columns) == [
        (*row, *extra_columns) for row in expected
    ]


def test_language_filter_keeps_documents_when_corpus_is_unlabeled(spark):
    docs = make_df(
        spark, SCHEMAS["documents"], [(1, "some words"), (2, "12"), (3, None)]
    )
    assert collect_sorted(
        corpus_pipeline.keep_identified_languages(spark, docs, ""), "doc_id"
    ) == [(1,)]


def test_tokenization_uses_one_python_worker_per_task(spark, monkeypatch):
    docs = make_numbered_documents(spark, EDGE_CASE_TEXTS)
    plans = []
    checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    tokenized_df = corpus_pipeline.tokenize(spark, docs, "")
    assert [
        plan.count("ArrowEvalPython")
        for plan in (*plans, get_physical_plan(tokenized_df))
    ] == [1, 1]
    assert collect_sorted(tokenized_df, "round_trips") == [(True,)] * len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("module", ["texts", "bpe"])
def test_workers_release_memory_after_task(spark, monkeypatch, tmp_path, module):
    marker_file = tmp_path / "released"
    monkeypatch.setattr(
        f"panelrisk.llm.{module}.release_memory", lambda: marker_file.touch()
    )
    corpus_pipeline.tokenize(
        spark, make_numbered_documents(spark, ["some words"]), ""
    ).collect()
    assert marker_file.exists()
