"""Test sentence span deduplication with worked examples and a sequential reference implementation."""

from __future__ import annotations

import re
from itertools import compress
from random import Random

import pytest

from panelrisk.llm import queries
from panelrisk.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_in_order,
    make_numbered_documents,
    prose,
    words,
)
from tests.support import collect_sorted, stored


def without_repeats(texts: list[str], rule: SpanRule) -> list[list[str]]:
    """Return the words of each text after removing repeated spans (reference implementation)."""
    seen, results = set(), []
    for text in texts:
        segments = re.split(r"""\n|(?<=[.!?])\s|(?<=[.!?]["')\]])\s""", text)
        sentences = [tuple(segment.split()) for segment in segments if segment.split()]

        def is_span(window: range) -> bool:
            n_words = sum(len(sentences[i]) for i in window)
            return n_words >= (
                rule.min_words if len(window) >= rule.sentences else rule.enough_words
            )

        windows, removed_indices = set(), set()
        for i in range(len(sentences)):
            forward = (range(i, stop + 1) for stop in range(i, len(sentences)))
            backward = (range(start, i + 1) for start in range(i, -1, -1))
            windows |= {
                next(filter(is_span, candidates), None)
                for candidates in (forward, backward)
            }
        for window in sorted(windows - {None}, key=lambda window: window.start):
            span = tuple(sentences[i] for i in window)
            removed_indices.update(window if span in seen else ())
            seen.add(span)
        tokens = [word for sentence in sentences for word in sentence]
        keep_mask = [
            i not in removed_indices
            for i, sentence in enumerate(sentences)
            for _ in sentence
        ]
        for i in range(len(tokens) - rule.passage_words + 1):
            passage = " ".join(tokens[i : i + rule.passage_words])
            if passage in seen:
                keep_mask[i : i + rule.passage_words] = [False] * rule.passage_words
            seen.add(passage)
        results.append(list(compress(tokens, keep_mask)))
    return results


def test_keeps_first_occurrence_of_passage(spark):
    random = Random(4)
    passage, prefix, suffix = (prose(random, size) for size in (60, 25, 25))
    unpunctuated = " ".join(words(random, 55))
    long_text = prose(random, 250_000)
    rows = [
        (9, f"{prefix} {passage} {suffix}"),
        (3, f"{passage}\n{passage}"),
        (None, f"Été. {passage}"),
        (1, f"Yes. No. Yes.\n{unpunctuated}"),
        (2, f"{unpunctuated}\nYes. No. Yes."),
        (8, passage.replace(" ", "  ")),
        (7, f"{long_text} {passage}"),
    ]
    actual = collect_in_order(
        remove_repeated_spans(make_documents(spark, rows)), "text", "removed_spans"
    )
    expected = [
        f"{prefix} {suffix}",
        passage,
        "Été.",
        rows[3][1],
        "Yes. No. Yes.",
        "",
        long_text,
    ]
    assert [text for text, _ in actual] == expected
    assert actual[0][1] == [(len(prefix) + 1, len(prefix) + len(passage) + 2)]


def test_removes_repeats_over_fifty_words_regardless_of_sentence_boundaries(spark):
    source_words = [f"word{i}" + "." * (i in (30, 42, 54, 85, 150)) for i in range(200)]
    texts, expected = [], []
    for size in (50, 51, 60):
        for start in range(1, 140, 7):
            tokens = [
                f"{size}x{start}{word}"
                for word in source_words[start - 1 : start + size + 1]
            ]
            texts += [" ".join(tokens), " ".join(["Before", *tokens[1:-1], "after."])]
            expected += [texts[-2], "Before after." if size > 50 else None]
    actual = collect_in_order(
        remove_repeated_spans(make_numbered_documents(spark, texts)), "text"
    )
    assert [
        text for text, expected_text in zip(actual, expected) if expected_text
    ] == list(filter(None, expected))
    assert [text.split() for text in actual] == without_repeats(texts, SpanRule())


def test_keeps_passage_in_all_rows_tied_for_lowest_id(spark):
    passage = prose(Random(5), 60)
    rows = [
        (1, passage),
        (1, passage),
        (1, f"So. {passage}"),
        (2, passage),
        (2, passage),
    ]
    rows += enumerate(EDGE_CASE_TEXTS * 2)
    actual = collect_in_order(
        remove_repeated_spans(make_documents(spark, rows)), "text"
    )
    assert actual == [passage, passage, f"So. {passage}", "", "", *EDGE_CASE_TEXTS * 2]


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(1, 1, 1), SpanRule(2, 5, 100)])
def test_matches_reference_on_repetitive_texts(spark, rule):
    random = Random(6)
    sentence_pool = [" ".join(words(random, size)) for size in (1, 2, 4, 9, 14, 33)]
    terminators = [". ", '?" ', "\n", "!\r\n\n"]
    texts = [
        "".join(
            random.choice(sentence_pool) + random.choice(terminators)
            for _ in range(random.randrange(12))
        )
        for _ in range(150)
    ]
    actual = collect_in_order(
        remove_repeated_spans(make_numbered_documents(spark, texts), rule), "text"
    )
    assert [text.split() for text in actual] == without_repeats(texts, rule)


def test_matches_reference_on_sample_data(spark, sample_data):
    texts = list(stored("documents", sample_data).sort_values("doc_id").text)
    actual = collect_sorted(queries.texts_without_repeats(spark, sample_data))
    assert [row[1].split() for row in actual] == without_repeats(texts, SpanRule())
    assert all(
        (original == cleaned) == (n_spans == 0)
        for original, (_, cleaned, n_spans, _) in zip(texts, actual)
    )
