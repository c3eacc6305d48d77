"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit has a binary classifier over character n-grams. A text is
assigned to the nearest codeword by loss-weighted decoding (Escalera, Pujol and Radeva, 2010): each
bit's logistic loss is weighted by its classifier's accuracy on that language. The model is fitted
on a bounded sample and applied to whole texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from panelrisk.llm.arrays import to_struct_array
from panelrisk.llm.frames import with_lookup_column, with_struct_fields
from panelrisk.llm.ngrams import Classifiers, HashedNgrams, fit_classifiers
from panelrisk.llm.texts import map_texts
from panelrisk.operators.bounded import collect_at_most
from panelrisk.storage import materialize

UNDETERMINED = "und"
FEATURES = HashedNgrams(char_orders=(1, 2, 3), fold_case=True)
TEXTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 500
MIN_MARGIN = 0.1
LETTER_PATTERN = r"\p{L}"
_NUM_CANDIDATE_CODES = 64


@dataclass(frozen=True)
class LanguageModel:
    """ECOC classifier. ``codewords`` (+1/-1) and ``trust`` (bit weights) have a row per language."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    trust: np.ndarray
    bits: Classifiers

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit log-odds to per-language probabilities.

        Distances are scaled so that the log-odds between the two closest codewords are the mean
        log-odds of the bits in which they differ.
        """
        distances = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        scale = self.codewords.shape[1] / max(least_distance(self.codewords), 1)
        odds = np.exp((distances.min(axis=1, keepdims=True) - distances) * scale)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(
        self, texts: pa.Array, min_margin: float = MIN_MARGIN
    ) -> pa.StructArray:
        valid_rows = pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
        valid_rows = np.flatnonzero(valid_rows.to_numpy(zero_copy_only=False))
        label = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        margin = np.zeros(len(texts))
        if len(valid_rows) and self.languages:
            probs = self.probabilities(self.bits.margins(texts.take(valid_rows)))
            second, best = np.sort(np.pad(probs, ((0, 0), (1, 0))))[:, -2:].T
            label[valid_rows], score[valid_rows], margin[valid_rows] = (
                probs.argmax(1) + 1,
                best,
                best - second,
            )
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(label),
            score=score,
            ambiguous=(label == 0) | (margin < min_margin),
        )


def codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to five languages, or the best of several random codes."""
    if num_languages <= 5:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        2 * (np.arange(num_languages)[:, None] % 2) - 1, ceil(6 * log2(num_languages))
    )
    rng = np.random.default_rng(0)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(_NUM_CANDIDATE_CODES)),
        key=least_distance,
    )


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(distances[np.triu_indices(len(code), 1)].min(initial=code.shape[1]))


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    features: HashedNgrams = FEATURES,
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, using at most ``texts_per_language`` whole texts per language.

    Distinct texts are sampled by hash. Rows with no language or no letters are ignored. If no
    languages remain, the model labels every text as undetermined.
    """
    sample = materialize(_sample_per_language(docs, texts_per_language))
    language_rows = collect_at_most(
        sample.select("lang").distinct(), MAX_LANGUAGES, "the set of languages"
    )
    languages = tuple(sorted(row.lang for row in language_rows))
    code = codewords(len(languages))
    positive_languages = [
        [name for name, bit in zip(languages, column) if bit > 0] for column in code.T
    ]
    classifiers = fit_classifiers(
        sample, features, [col("lang").isin(names) for names in positive_languages]
    )
    return LanguageModel(
        languages,
        code,
        _compute_bit_weights(sample, languages, code, classifiers),
        classifiers,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``ambiguous``, based only on ``text``.

    A text is ambiguous if its top two probabilities differ by less than ``min_margin``. Exact ties
    are broken alphabetically. A text that is null or has no letters is labelled ``und``, has a
    score of 0, and is also flagged as ambiguous.
    """
    return_type = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    return with_struct_fields(
        docs,
        map_texts("text", lambda texts: model.predict(texts, min_margin), return_type),
    )


def _sample_per_language(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Hash each language's texts into buckets and keep the text with the smallest hash in each."""
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN))
    hashed = labelled.select("lang", "text", xxhash64("lang", "text").alias("hash"))
    sampled_hashes = hashed.groupBy("lang", pmod("hash", num_buckets)).agg(
        F.min("hash").alias("hash")
    )
    annotated = with_lookup_column(
        hashed, col("hash"), sampled_hashes.select("hash", lit(True)), "is_drawn"
    )
    return annotated.filter("is_drawn").select("lang", "text").distinct()


def _compute_bit_weights(
    sample: DataFrame,
    languages: tuple[str, ...],
    code: np.ndarray,
    classifiers: Classifiers,
) -> np.ndarray:
    """Return each classifier's smoothed accuracy by language, normalised so each row sums to one."""
    predictions = map_texts(
        "text",
        lambda texts: pa.array(
            (classifiers.margins(texts) > 0).tolist(), pa.list_(pa.bool_())
        ),
        "array<boolean>",
    )
    prediction_counts = (
        sample.select("lang", predictions.alias("votes"))
        .selectExpr("lang", "posexplode(votes) AS (bit, vote)")
        .groupBy("lang", "bit", "vote")
        .count()
    )
    correct = np.ones(code.shape)
    total = np.full(code.shape, 2.0)
    for lang, bit, prediction, count in collect_at_most(
        prediction_counts, 2 * code.size, "the tally of bits"
    ):
        cell = languages.index(lang), bit
        correct[cell] += count * (prediction == (code[cell] > 0))
        total[cell] += count
    accuracy = correct / total
    return accuracy / accuracy.sum(axis=1, keepdims=True)
