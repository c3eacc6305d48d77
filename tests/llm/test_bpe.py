"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from panelrisk.llm import bpe, queries
from panelrisk.llm.perfect_hash import PerfectHash
from panelrisk.llm.tables import get_rank_file_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_order,
    make_numbered_documents,
    prose,
)
from tests.support import collect_sorted, stored

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(get_rank_file_path())


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("size", [1, 2, 3, 50, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


def test_whole_token_lookup_matches_only_vocabulary_tokens(vocabulary):
    assert list(vocabulary.whole_ids(vocabulary.tokens)) == list(
        range(len(vocabulary.tokens))
    )
    assert (
        list(vocabulary.whole_ids(pa.array([b"qzxqzxqzx", b" the\0", b""]))) == [-1] * 3
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    strategies.lists(strategies.text("ab", min_size=2, max_size=4), unique=True),
    strategies.text("ab", min_size=1, max_size=30),
)
def test_merges_lowest_rank_first_with_leftmost_tiebreak(tokens, piece):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    parts = [char.encode() for char in piece]
    while merge_candidates := [
        (ranks[pair], i)
        for i in range(len(parts) - 1)
        if (pair := parts[i] + parts[i + 1]) in ranks
    ]:
        _, i = min(merge_candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert bpe.Vocabulary(ranks).merged_ids(piece.encode()) == [
        ranks[part] for part in parts
    ]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids
):
    unicode_text = " ".join(
        f"a{chr(code_point)}1 {chr(code_point) * 2}" for code_point in range(0x800)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        unicode_text,
        "ab" * 10_000,
        prose(Random(1), 250_000),
    ]
    actual = collect_in_order(
        bpe.decode(
            bpe.encode(make_numbered_documents(spark, texts), vocabulary), vocabulary
        ),
        *("token_ids", "n_tokens", "decoded"),
    )
    for text, (ids, num_tokens, decoded) in zip(texts, actual, strict=True):
        assert ids == expected_ids(text)
        assert (num_tokens, decoded) == (len(ids), (text or "").encode())


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    id_arrays = (
        "array(array(), NULL, array(0, NULL), array(-1), array(999999), array(0, 0))"
    )
    df = spark.sql(f"SELECT posexplode({id_arrays}) AS (n, token_ids)")
    assert collect_in_order(bpe.decode(df, vocabulary), "decoded") == [
        b"",
        None,
        None,
        None,
        None,
        b"!!",
    ]


def test_round_trip_fails_only_when_split_pattern_drops_text(spark, vocabulary):
    docs_df = make_numbered_documents(spark, [None, "", "Été", "two words"])
    result_df = bpe.check_round_trip(
        bpe.encode(docs_df, vocabulary, r"\S+"), vocabulary
    )
    assert collect_in_order(result_df, "round_trips") == [True, True, True, False]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})


def test_token_digests_match_tiktoken(spark, sample_data, expected_ids):
    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        payloads = ",".join(map(str, ids)), text
        return len(ids), *(sha256(payload.encode()).hexdigest() for payload in payloads)

    docs = stored("documents", sample_data).itertuples()
    expected = [(doc.doc_id, *compute_digests(doc.text)) for doc in docs]
    assert collect_sorted(queries.token_digests(spark, sample_data)) == sorted(expected)
