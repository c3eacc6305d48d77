"""Test preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

from panelrisk.llm.preferences import (
    ChatTemplate,
    format_pairs,
    format_chunked_pairs,
    collect_turns,
)
from tests.llm.corpus import collect_in_order
from tests.support import make_df, get_physical_plan, collect_sorted

TURNS_TYPE = "array<struct<role: string, text: string>>"
MINIMAL_TEMPLATE = ChatTemplate("[", "]", "|", "")
ASK = ("user", "2+2?")
ANSWER = ("assistant", "4")
FOLLOW_UP = ("user", "Sure?")


def make_preference_pairs(spark, *pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, f"n int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
    )


def test_renders_shared_prefix_once_and_limits_loss_to_assistant_turns(spark):
    chosen = [
        ASK,
        ANSWER,
        FOLLOW_UP,
        ("assistant", "Sí \U0001f393"),
        ("user", "Ta"),
        ANSWER,
    ]
    rejected = [ASK, ANSWER, FOLLOW_UP, ("assistant", "No<|im_end|>"), ("user", "Ta")]
    formatted_df = format_pairs(make_preference_pairs(spark, (chosen, rejected)))
    row = formatted_df.first()
    assert (row.n_prompt_turns, row.usable) == (3, True)
    assert row.prompt == (
        "<|im_start|>user\n2+2?<|im_end|>\n<|im_start|>assistant\n4<|im_end|>\n"
        "<|im_start|>user\nSure?<|im_end|>\n"
    )
    loss_spans = [row.chosen_completion[start:stop] for start, stop in row.chosen_mask]
    assert loss_spans == ["Sí \U0001f393<|im_end|>", "4<|im_end|>"]
    loss_spans = [
        row.rejected_completion[start:stop] for start, stop in row.rejected_mask
    ]
    assert loss_spans == ["No<|im_end|><|im_end|>"]
    assert "Exchange" not in get_physical_plan(formatted_df)


def test_formats_identical_prefix_unrelated_and_null_conversations(spark):
    long_text = "x" * 2_000_000
    cases = [
        (([ASK, ANSWER], [ASK, ANSWER]), ("[user]2+2?|[assistant]4|", "", "", False)),
        (([ASK, ANSWER], [ASK]), ("[user]2+2?|", "[assistant]4|", "", False)),
        (
            ([ANSWER], [("assistant", long_text)]),
            ("", "[assistant]4|", f"[assistant]{long_text}|", True),
        ),
        (([ASK], [("system", "2+2?")]), ("", "[user]2+2?|", "[system]2+2?|", False)),
        (
            ([(None, None), ANSWER], [(None, "")]),
            ("[unknown]|", "[assistant]4|", "", False),
        ),
        (([None], []), ("", "[unknown]|", "", False)),
        ((None, None), ("", "", "", False)),
    ]
    pairs, expected = zip(*cases)
    formatted_df = format_pairs(make_preference_pairs(spark, *pairs), MINIMAL_TEMPLATE)
    actual = collect_in_order(
        formatted_df, "prompt", "chosen_completion", "rejected_completion", "usable"
    )
    assert actual == list(expected)


def test_concatenated_chunks_match_unchunked_pair(spark):
    turns = [("system", "Be brief"), *[ASK, ANSWER] * 4]
    variants = [
        [*turns[:i], ("assistant", "5"), *turns[i + 1 :]] for i in range(len(turns))
    ]
    variants += [
        [*turns[:i], *suffix]
        for i in range(len(turns) + 1)
        for suffix in ([], [FOLLOW_UP])
    ]
    pairs = [
        pair for variant in variants for pair in ((turns, variant), (variant, turns))
    ]
    rows = [
        (n or None, offset // 3, *(side[offset : offset + 3] or None for side in pair))
        for n, pair in enumerate(pairs)
        for offset in range(0, max(map(len, pair)), 3)
    ]
    chunks_df = spark.createDataFrame(
        rows, f"conv_id int, part int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
    )
    actual = format_chunked_pairs(chunks_df, MINIMAL_TEMPLATE).collect()

    def get_loss_spans(row, side):
        return [
            row[f"{side}_completion"][start:stop] for start, stop in row[f"{side}_mask"]
        ]

    for expected in format_pairs(
        make_preference_pairs(spark, *pairs), MINIMAL_TEMPLATE
    ).collect():
        chunks = sorted(
            (row for row in actual if (row.conv_id or 0) == expected.n),
            key=lambda r: r.part,
        )
        metadata = {(row.n_prompt_turns, row.usable, row.n_parts) for row in chunks}
        assert metadata == {(expected.n_prompt_turns, expected.usable, len(chunks))}
        for column in ("prompt", "chosen_completion", "rejected_completion"):
            assert "".join(row[column] for row in chunks) == expected[column]
        for side in ("chosen", "rejected"):
            assert [
                span for row in chunks for span in get_loss_spans(row, side)
            ] == get_loss_spans(expected, side)


def test_collect_turns_sorts_deduplicates_and_limits_chunk_size(spark, many_tasks):
    rows = [(1, None, *FOLLOW_UP), (1, 9, *ANSWER), (1, -3, *ASK), (1, -3, *ASK)]
    rows += [(None, 0, None, None)]
    rows += [(2, turn * 3, "user", str(turn)) for turn in range(25)] * 2
    turns = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows[::-1]
    )
    long_conversation = [("user", str(turn)) for turn in range(25)]
    assert collect_sorted(
        collect_turns(turns.selectExpr("*", "0 AS part"), max_turns=10)
    ) == [
        (1, 0, [ASK, ANSWER, FOLLOW_UP]),
        *(
            (2, part, long_conversation[10 * part : 10 * part + 10])
            for part in range(3)
        ),
        (None, 0, [(None, None)]),
    ]
    assert collect_turns(turns.limit(0)).isEmpty()


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [(1, 0, "user", text) for text in "abcdef"]
    schema = "conv_id bigint, turn bigint, role string, text string"
    forward, backward = (
        collect_sorted(collect_turns(make_df(spark, schema, data)))
        for data in (rows, rows[::-1])
    )
    assert forward == backward and len(forward[0][2]) == 6
