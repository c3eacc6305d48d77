"""Behavior shared by all operators: empty input, passthrough columns, invalid UTF-8 and plans."""

from __future__ import annotations

import re
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, expr

from panelrisk.llm import (
    bpe,
    decontamination,
    extraction,
    frames,
    jaccard,
    language,
    line_templates,
    preferences,
    quality,
    queries,
    sentence_spans,
    sharding,
)
from panelrisk.llm.__main__ import main
from panelrisk.llm.tables import read_table
from tests.llm.corpus import make_numbered_documents, prose, with_passthrough_columns
from tests.support import get_physical_plan, collect_sorted

BYTE_VOCABULARY = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
TURNS_EXPR = "array(struct('assistant' AS role, text))"

# Every operator takes the same DataFrame, which has all the columns that any of them reads.
OPERATORS = {
    "bpe": lambda docs: bpe.decode(bpe.encode(docs, BYTE_VOCABULARY), BYTE_VOCABULARY),
    "components": jaccard.with_components,
    "near duplicates": jaccard.drop_near_duplicates,
    "shards": lambda docs: sharding.assign_shards(docs, 2),
    "lines": line_templates.drop_recurring_lines,
    "spans": sentence_spans.remove_repeated_spans,
    "language": lambda docs: language.identify_language(
        docs, language.fit_language_model(docs)
    ),
    "leaks": lambda docs: decontamination.flag_contamination(docs, docs),
    "preferences": preferences.format_pairs,
    "pages": extraction.extract_main_text,
    "quality": lambda docs: quality.score_quality(
        docs, quality.fit_quality_model(docs, docs)
    ),
}
INTERNAL_COLUMN_NAMES = (
    """key value row node size count features label set_id doc start leaf good last draw
    host path _found _wanted _OFFERED _fields _cuts _data _keeper _paths _leaks _group
    a.b `""".split()
)


def inputs(spark):
    footer = prose(Random(0), 40).replace("\n", " ")
    docs = make_numbered_documents(
        spark, [f"{prose(Random(seed), 60)}\n{footer}" for seed in range(1, 9)]
    )
    # Prepend synthetic invalid UTF-8 bytes to one document.
    corrupted_text = expr("if(n = 0, concat(string(X'FF20C3'), text), text)")
    return docs.withColumn("text", corrupted_text).selectExpr(
        "*",
        "string(n % 2) AS lang",
        "n % 2 AS quality",
        "doc_id AS item_id",
        "'http://a.example' AS url",
        "text AS html",
        f"{TURNS_EXPR} AS chosen",
        f"{TURNS_EXPR} AS rejected",
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    """Run each operator on empty input and on input with conflicting or special column names."""

    def run_operator(operator):
        empty_df = operator(inputs(spark).where("n < 0"))
        added_columns = [
            name for name in empty_df.columns if name not in inputs(spark).columns
        ]
        conflicting_df = operator(
            with_passthrough_columns(
                inputs(spark), [*INTERNAL_COLUMN_NAMES, *added_columns]
            )
        )
        return empty_df, empty_df.collect(), conflicting_df, conflicting_df.collect()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_operator, operator)
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_conflicting_column_names(outcomes, name):
    empty_df, empty_rows, conflicting_df, rows = outcomes[name].result()
    assert empty_rows == [] and len(rows) == 8
    passthrough_dtypes = [(column, "string") for column in INTERNAL_COLUMN_NAMES]
    assert sorted(conflicting_df.dtypes) == sorted(
        [*empty_df.dtypes, *passthrough_dtypes]
    )
    assert all(
        row[column] == column for row in rows for column in INTERNAL_COLUMN_NAMES
    )


def test_sharding_and_chat_formatting_use_no_python_udfs(
    spark, sample_data, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    turns = preferences.collect_turns(read_table(spark, sample_data, "conversations"))
    pairs = preferences.format_pairs(
        turns.selectExpr("turns AS chosen", "turns AS rejected")
    )
    plans += [
        get_physical_plan(pairs),
        get_physical_plan(queries.document_shards(spark, sample_data)),
    ]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_lookup_above_broadcast_limit_uses_shuffle_join(spark, monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(50)
    lookup_df = spark.range(0, 50, 2).selectExpr("id", "-id")
    broadcast_df = frames.with_lookup_column(df, col("id"), lookup_df, "found")
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    shuffled_df = frames.with_lookup_column(df, col("id"), lookup_df, "found")
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert collect_sorted(shuffled_df) == collect_sorted(broadcast_df)


def test_cli_writes_query_result(spark, sample_data, tmp_path):
    main(["main_texts", sample_data, str(tmp_path / "texts")])
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert output_df.count() == read_table(spark, sample_data, "pages").count()


def test_task_code_unpickles_without_importing_library(tmp_path):
    task_objects = (
        bpe._Encoder(BYTE_VOCABULARY, bpe.SPLIT_PATTERN),
        jaccard.JaccardSimilarity(),
        line_templates.TemplateTree(),
        sentence_spans.SpanRule(),
        language.LanguageModel,
        decontamination._PassageIndex,
        extraction._extract_batch,
        quality.QualityModel,
        quality.text_counts,
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); sys.exit('panelrisk' in sys.modules)"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(task_objects), cwd=tmp_path, check=True
    )
