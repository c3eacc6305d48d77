"""Queries that run each operator with its default settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.llm import (
    bpe,
    decontamination,
    extraction,
    jaccard,
    language,
    line_templates,
    quality,
    sentence_spans,
    sharding,
)
from panelrisk.llm.frames import text_key
from panelrisk.llm.tables import get_rank_file_path, read_table

SHARDS = 40
_ROW_OVERHEAD_BYTES = 16
_REMOVED_BYTES_EXPR = "aggregate(removed_spans, 0L, (sum, s) -> sum + s.stop - s.start)"


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(get_rank_file_path(tokenizer_dir))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate connected component and its number of direct matches."""
    components = jaccard.with_components(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards with equal row counts, co-locating duplicate texts.

    Null text counts as zero bytes. Under the ``rows`` sharding strategy (the ``law`` column), adding
    a shard redistributes all rows, so ``grown_shard`` is null.
    """
    docs = with_sql_columns(
        read_table(spark, data_dir, "documents"), text="coalesce(text, '')"
    )
    entries = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        *columns(
            size=f"octet_length(text) + {_ROW_OVERHEAD_BYTES}L",
            text_crc32="crc32(text)",
        ),
    )
    return sharding.assign_shards(entries, SHARDS, link_by=["text_key"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template also appears in other documents."""
    cleaned = line_templates.drop_recurring_lines(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_dropped_lines",
        *columns(n_removed_bytes=_REMOVED_BYTES_EXPR),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    cleaned = sentence_spans.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_repeated_spans",
        *columns(n_removed_bytes=_REMOVED_BYTES_EXPR),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a third (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = with_sql_columns(docs, held_out="crc32(string(doc_id)) % 3 <=> 1")
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and maximum overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        *columns(
            item_ids="leaks.item_id", overlap="coalesce(array_max(leaks.overlap), 0D)"
        ),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content and its DOM path."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", "n_chars", "content_path", "by_consensus"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the classifier."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "quality_probability"
    )
