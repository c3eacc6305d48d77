"""Hashed n-gram features of whole texts, and logistic regression classifiers trained on them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, pmod, xxhash64

from panelrisk.llm.arrays import sizes_to_offsets, hash_windows
from panelrisk.llm.sums import sum_over_tasks
from panelrisk.llm.texts import TextBatch
from panelrisk.models.scoring import sigmoid, to_matrix

PENALTY = 1e-4
EPOCHS = 12
EXAMPLES_PER_TASK = 2000
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class HashedNgrams:
    """Character and word n-grams hashed into ``2 ** bits`` features.

    Each value is the square root of the feature's relative frequency in the text, so feature
    vectors have unit L2 norm regardless of text length.
    """

    char_orders: tuple[int, ...]
    word_orders: tuple[int, ...] = ()
    fold_case: bool = False
    bits: int = 16

    def rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse vector as sorted feature indices and their values."""
        batch = TextBatch(pc.utf8_lower(texts) if self.fold_case else texts)
        ngrams_by_order = [*self._char_ngrams(batch), *self._word_ngrams(batch)]
        for text_ngrams in zip(*ngrams_by_order):
            indices, counts = np.unique(np.concatenate(text_ngrams), return_counts=True)
            yield indices, np.sqrt(counts / max(counts.sum(), 1))

    def _char_ngrams(self, batch: TextBatch) -> Iterator[list[np.ndarray]]:
        chars = np.frombuffer(
            batch.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = sizes_to_offsets(batch.count(batch.data & 0xC0 != 0x80))
        hashes = np.ones(len(chars), np.uint32)
        for order in range(1, max(self.char_orders, default=0) + 1):
            last_chars = chars[order - 1 :]
            hashes = (
                (hashes ^ (hashes >> 15))[: len(last_chars)] + last_chars
            ) * _MULTIPLIER
            if order in self.char_orders:
                yield _split_ngrams_by_text(hashes >> (32 - self.bits), offsets, order)

    def _word_ngrams(self, batch: TextBatch) -> Iterator[list[np.ndarray]]:
        if self.word_orders:
            words = batch.words()
            hashes = batch.hashes(words)
            for order in self.word_orders:
                indices = hash_windows(hashes, order) >> (64 - self.bits)
                yield _split_ngrams_by_text(
                    indices.astype(np.uint32), words.bounds, order
                )


def _split_ngrams_by_text(
    ngrams: np.ndarray, offsets: np.ndarray, order: int
) -> list[np.ndarray]:
    """Split n-grams by text, dropping those that cross a text boundary."""
    return [
        ngrams[start : max(stop - order + 1, 0)]
        for start, stop in pairwise(offsets.tolist())
    ]


@dataclass(frozen=True)
class Classifiers:
    """Binary logistic regression models over shared features, with one weight column per model."""

    features: HashedNgrams
    weights: np.ndarray
    intercepts: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds, with one row per text and one column per classifier."""
        dot_products = [
            values @ self.weights.take(indices, 0)
            for indices, values in self.features.rows(texts)
        ]
        return np.array(dot_products) + self.intercepts


def fit_classifiers(
    sample: DataFrame, features: HashedNgrams, targets: Sequence[Column]
) -> Classifiers:
    """Fit an L2-regularised classifier on ``text`` for each boolean target.

    The sample is hashed into partitions of bounded size. Each task fits all targets on its
    partition, and the models are averaged (Mann et al., 2009). This takes one job, whereas MLlib
    would run one per target and iteration. A constant target gets an intercept-only model based on
    its class counts with add-one smoothing, which gives even odds for an empty sample.
    """
    labelled = sample.select(
        "text", array(*targets).cast("array<double>").alias("labels")
    )
    positive_counts = [count_if(col("labels")[i] > 0) for i in range(len(targets))]
    num_examples, *positive_counts = labelled.agg(count("*"), *positive_counts).first()
    shape = (1 << features.bits) + 1, len(targets)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        examples = [
            (indices, values.astype(np.float32), labels)
            for batch in batches
            for (indices, values), labels in zip(
                features.rows(batch["text"]), to_matrix(batch["labels"], shape[1])
            )
        ]
        return _fit_sdca(examples, shape).ravel() * len(examples) / max(num_examples, 1)

    text_hash = xxhash64("text")
    num_partitions = max(ceil(num_examples / EXAMPLES_PER_TASK), 1)
    partitioned = labelled.repartitionById(
        num_partitions, pmod(text_hash, num_partitions).cast("int")
    )
    ordered = partitioned.sortWithinPartitions(text_hash, "labels")
    model = sum_over_tasks(ordered, fit_partition, shape[0] * shape[1]).reshape(shape)
    positives = np.array(positive_counts)
    negatives = num_examples - np.array(positive_counts)
    has_both_classes = (positives > 0) & (negatives > 0)
    intercepts = np.where(
        has_both_classes, model[-1], np.log((positives + 1) / (negatives + 1))
    )
    return Classifiers(features, model[:-1] * has_both_classes, intercepts)


def _fit_sdca(examples: Sequence[tuple], shape: tuple[int, int]) -> np.ndarray:
    """Fit weights by SDCA (Shalev-Shwartz and Zhang, 2013), with the intercepts in the last row."""
    model = np.zeros(shape)
    duals = np.zeros((len(examples), shape[1]))
    scaled_penalty = PENALTY * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            indices, values, labels = examples[i]
            weights = model.take(indices, axis=0)
            residual = labels - sigmoid(values @ weights + model[-1]) - duals[i]
            # An example's squared norm is 2 with the intercept; the loss curvature is at most 1/4.
            step = residual / (scaled_penalty + 0.5)
            duals[i] += scaled_penalty * step
            model[indices] = weights + values[:, None] * step
            model[-1] += step
    return model
