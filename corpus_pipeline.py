"""Preprocess raw documents into token ids for language model training.

    spark-submit corpus_pipeline.py <data folder> <new output folder>

The data folder must contain ``documents.parquet`` and ``benchmark.parquet``, and TOKENIZER_DIR must
point to the folder of BPE ranks. Each stage writes Parquet that the next stage reads, so
intermediate results can be inspected. Every stage except the last preserves its input columns. All
stages support empty input and null or duplicate ids.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from panelrisk.llm import bpe, decontamination, jaccard, language, line_templates
from panelrisk.llm.tables import get_rank_file_path, read_table
from panelrisk.session import build_session
from panelrisk.storage import materialize, new_shared_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or an ambiguous language.

    The model is fitted on documents with a language label. If none are labeled, every document
    that contains a letter is kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(language.LETTER_PATTERN))
    return (
        language.identify_language(_pack_doc_struct(docs), model)
        .filter("NOT ambiguous")
        .select("doc.*")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line template only in its first document, and update ``n_chars``.

    Documents left blank by this step are dropped. Those that were already blank are unchanged.
    """
    cleaned = line_templates.drop_recurring_lines(
        _pack_doc_struct(docs), keep_first=True
    )
    filtered = cleaned.filter(r"n_dropped_lines = 0 OR text RLIKE '\\S'")
    doc = col("doc").withField("text", col("text"))
    doc = doc.withField("n_chars", length("text").cast("bigint"))
    return filtered.select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents without text are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = decontamination.flag_contamination(_pack_doc_struct(docs), benchmark)
    return flagged.filter("NOT contaminated").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Null text produces no tokens and decodes to an empty string.
    """
    vocabulary = bpe.Vocabulary.read(get_rank_file_path())
    # Materialize between the two steps. In a single task, each would need its own Python worker,
    # which the executor would then keep alive.
    return bpe.check_round_trip(materialize(bpe.encode(docs, vocabulary)), vocabulary)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output.

    Each stage writes under ``out_dir``, by default a new folder under ``spark.checkpoint.dir``.
    Nothing is overwritten: a stage fails if its output folder already exists.
    """
    out_dir = out_dir or new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out_dir}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _pack_doc_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``doc`` struct to avoid collisions with columns added by operators."""
    return docs.select("doc_id", "text", struct("*").alias("doc"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
