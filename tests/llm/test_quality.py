"""Test quality counts against known values, and classifier held-out accuracy and calibration."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from panelrisk.llm import quality
from panelrisk.llm.quality import fit_quality_model, score_quality
from panelrisk.llm.tables import read_table
from tests.llm.corpus import (
    make_documents,
    collect_in_order,
    make_numbered_documents,
    prose,
)
from tests.support import make_df, stored


def make_labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def test_text_counts_match_hand_computed_values():
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é\xa0\U0001f393 #*$%&|<>!": (2, 12, 8, 0, 0),
        "a\na\na \n\n\nA": (4, 4, 0, 1, 0),
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a b c": (3, 3, 0, 0, 0),
        "z z z z y": (5, 5, 0, 0, 4),
        "spam\n" * 300_000: (300_000, 1_200_000, 0, 299_999, 300_000),
    }
    assert list(zip(*quality.text_counts(pa.array(list(cases))).values())) == list(
        cases.values()
    )


def test_falls_back_to_base_rules_without_labels(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    word_lists = [
        distinct_words[:49],
        distinct_words[:50],
        *(distinct_words[:-n] + distinct_words[:n] for n in (25, 26)),
    ]
    docs = make_numbered_documents(spark, [*map(" ".join, word_lists), None])
    scored_df = score_quality(
        docs, fit_quality_model(docs, make_labels(spark, [(0, None), (None, 0)]))
    )
    actual = collect_in_order(scored_df, "base_failed", "kept", "quality_probability")
    assert actual == [
        (failed, not failed, 0.5) for failed in (True, False, False, True, True)
    ]


def test_uses_min_label_per_id_and_predicts_constant_for_single_class(spark):
    text = prose(Random(1), 80)
    docs = make_documents(
        spark, [(1, text), (1, text), (1, text + " more"), (None, text), (2, None)]
    )
    model = fit_quality_model(
        docs, make_labels(spark, [(1, 1), (1, 0), (2, 1), (3, 1)])
    )
    actual = collect_in_order(score_quality(docs, model), "kept", "quality_probability")
    assert actual == [(False, pytest.approx(1 / 3))] * 5


def test_predictions_match_held_out_labels(spark, sample_data):
    docs, labels = (
        read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    scored_df = (
        score_quality(docs.where("doc_id % 2 = 1"), model)
        .where("NOT base_failed")
        .toPandas()
    )
    labeled_df = scored_df.merge(stored("labels", sample_data))
    assert labeled_df.query("quality == 1").kept.mean() > 0.98
    assert labeled_df.query("quality == 0").kept.mean() < 0.1


def test_probabilities_are_calibrated_on_noisy_labels(spark):
    random = Random(2)
    positive_rates = {str.lower: 0.8, str.upper: 0.3}
    case_fns = random.choices(list(positive_rates), k=3000)
    docs = make_numbered_documents(
        spark, [case_fn(prose(random, 30)) for case_fn in case_fns]
    )
    labels = [
        (doc_id, int(random.random() < positive_rates[case_fn]))
        for doc_id, case_fn in enumerate(case_fns)
    ]
    model = fit_quality_model(docs, make_labels(spark, labels), training_rows=2400)
    for case_fn, rate in positive_rates.items():
        held_out_texts = pa.array([case_fn(prose(random, 30)) for _ in range(200)])
        errors = model.probabilities(held_out_texts) - rate
        assert abs(errors.mean()) < 0.05 and np.square(errors).mean() < 0.02
