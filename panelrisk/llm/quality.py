"""Document quality filter combining count-based heuristics with a calibrated n-gram classifier.

The classifier is a logistic regression on hashed word and character n-grams, fitted on a bounded
sample of labelled documents. A holdout set is used to calibrate its probabilities (Platt, 1999).
Counts and scores are computed in one pass over Arrow batches, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, xxhash64

from panelrisk.llm.arrays import (
    to_struct_array,
    hash_windows,
    parent_indices,
    salt_hashes,
    mark_duplicates,
)
from panelrisk.llm.frames import with_lookup_column, with_struct_fields
from panelrisk.llm.ngrams import Classifiers, HashedNgrams, fit_classifiers
from panelrisk.llm.texts import Spans, TextBatch, map_texts
from panelrisk.storage import materialize

FEATURES = HashedNgrams(char_orders=(1, 3), word_orders=(1, 2))
TRAINING_ROWS = 8000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL_BYTE = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW_WORDS = 3
_HOLDOUT_CONDITION = "pmod(xxhash64(text), 4) = 0"


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A classifier and the Platt scaling parameters that calibrate its log-odds."""

    classifier: Classifiers
    slope: float = 1.0
    offset: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        log_odds = self.slope * self.classifier.margins(texts)[:, 0] + self.offset
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    features: HashedNgrams = FEATURES,
) -> QualityModel:
    """Fit a model of the binary ``quality`` label on at most ``training_rows`` full documents.

    Documents are sampled by a hash of ``doc_id``. Null labels, ids and texts are ignored. Duplicate
    ids resolve to the lowest label and the lexicographically first text, and duplicate texts count
    once. If either class is missing, every text gets the same probability, which is 0.5 when there
    are no examples at all.
    """
    non_null_docs = docs.select("doc_id", "text").filter("text IS NOT NULL")
    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min(col("quality").cast("int")) > 0).alias("good"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(training_rows)
    )
    sample = materialize(
        with_lookup_column(non_null_docs, col("doc_id"), sampled_labels, "good")
        .filter("good IS NOT NULL")
        .groupBy("doc_id", "good")
        .agg(F.min("text").alias("text"))
        .select("text", "good")
        .distinct()
    )
    classifier = fit_classifiers(
        sample.filter(f"NOT {_HOLDOUT_CONDITION}"), features, [col("good")]
    )
    return _fit_platt_scaling(classifier, sample.filter(_HOLDOUT_CONDITION))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Score ``text``, adding ``COUNT_COLUMNS``, ``quality_probability``, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once in the
    text. A text fails the base rules if it is too short or too repetitive; null is treated as empty.
    ``kept`` is true if it passes those rules and its probability meets the threshold.
    """

    def compute_metrics(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            **text_counts(texts), quality_probability=model.probabilities(texts)
        )

    schema = ", ".join(
        [*(f"{name} bigint" for name in COUNT_COLUMNS), "quality_probability double"]
    )
    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    passes_classifier = col("quality_probability") >= thresholds.min_probability
    return (
        with_struct_fields(docs, map_texts("text", compute_metrics, schema))
        .withColumn(
            "base_failed", (col("n_words") < thresholds.min_words) | is_repetitive
        )
        .withColumn("kept", ~col("base_failed") & passes_classifier)
    )


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    batch = TextBatch(texts)
    words = batch.words()
    counts = (
        words.counts,
        batch.count(~batch.is_space() & (batch.data & 0xC0 != 0x80)),
        batch.count(_IS_SYMBOL_BYTE[batch.data]),
        _count_duplicate_lines(batch, words),
        _count_repeated_words(batch, words),
    )
    return dict(zip(COUNT_COLUMNS, counts))


def _count_duplicate_lines(batch: TextBatch, words: Spans) -> np.ndarray:
    lines = batch.lines()
    text_idx = parent_indices(lines.bounds)
    words_per_line = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0)
    is_duplicate = mark_duplicates(salt_hashes(batch.hashes(lines), text_idx)) & (
        words_per_line > 0
    )
    return np.bincount(text_idx[is_duplicate], minlength=len(batch))


def _count_repeated_words(batch: TextBatch, words: Spans) -> np.ndarray:
    text_idx = parent_indices(words.bounds)
    starts, _ = words.windows(_WINDOW_WORDS)
    keys = salt_hashes(
        hash_windows(batch.hashes(words), _WINDOW_WORDS)[starts], text_idx[starts]
    )
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate((duplicate_idx, duplicate_idx + 1))]]
    is_repeated = np.zeros(len(text_idx), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return np.bincount(text_idx[is_repeated], minlength=len(batch))


def _fit_platt_scaling(classifier: Classifiers, holdout: DataFrame) -> QualityModel:
    """Fit Platt scaling. Smoothed targets keep the parameters finite when the classes are separable."""
    margin = map_texts(
        "text", lambda texts: pa.array(classifier.margins(texts)[:, 0]), "double"
    )
    scored = materialize(holdout.select("good", margin.alias("margin")).repartition(1))
    n_positive, n_negative = scored.agg(
        count_if("good"), count_if(~col("good"))
    ).first()
    if not n_positive or not n_negative:
        return QualityModel(classifier)
    target = f"if(good, {n_positive + 1} / {n_positive + 2}, 1 / {n_negative + 2})"
    examples = scored.select(
        array_to_vector(array("margin")).alias("features"),
        expr(f"stack(2, 1D, {target}, 0D, 1 - {target}) AS (label, weight)"),
    )
    calibrator = LogisticRegression(weightCol="weight").fit(examples)
    return QualityModel(
        classifier, float(calibrator.coefficients[0]), calibrator.intercept
    )
