"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm import bpe, corpus, queries
from shelfwright.llm.vocabulary import Vocabulary
from tests.llm.corpora import make_documents_df, make_documents, read_rows
from tests.support import collect_sorted_rows, final_plan

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return corpus.load_vocabulary()


def build_tiktoken_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, min_size=8),
    st.text("abc", min_size=1),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, word):
    synthetic_vocab = Vocabulary(
        SINGLE_BYTE_RANKS
        | {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    )
    assert synthetic_vocab.ids(word.encode() * 3) == build_tiktoken_encoder(
        synthetic_vocab
    ).encode_ordinary(word * 3)


@pytest.mark.parametrize("folder", ["medium_folder", "odd_corpus", "empty_corpus"])
def test_token_digests_match_tiktoken(spark, request, vocabulary, folder):
    encoder = build_tiktoken_encoder(vocabulary)
    expected = Counter()
    for row in read_rows(folder := request.getfixturevalue(folder)):
        ids = encoder.encode_ordinary(text := row["text"] or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected[row["doc_id"], len(ids), *digests] += 1
    assert (
        Counter(collect_sorted_rows(queries.token_digests(spark, folder))) == expected
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    char_class_vocab = Vocabulary(SINGLE_BYTE_RANKS, kind)
    expected = bytes(
        build_tiktoken_encoder(char_class_vocab).encode_ordinary(all_chars)
    ).decode()
    assert not set(char_class_vocab.words(all_chars)) ^ set(expected)


def test_encoding_matches_tiktoken_for_recent_unicode_characters(spark, vocabulary):
    text = "\U000323b0's \ua7ce. 1\U00011de0'd"
    expected = build_tiktoken_encoder(vocabulary).encode_ordinary(text)
    assert collect_sorted_rows(
        bpe.encode(make_documents_df(spark, make_documents([text])), vocabulary)
    ) == [(0, expected)]


def test_small_blocks_round_trip(odd_docs, odd_rows, vocabulary):
    decoded = bpe.decode(
        bpe.encode(odd_docs, vocabulary, block_characters=0), vocabulary
    )
    assert Counter(collect_sorted_rows(decoded)) == Counter(
        (row["doc_id"], (row["text"] or "").encode()) for row in odd_rows
    )


def test_encode_supports_token_ids_above_16_bits(spark):
    large_id_vocab = Vocabulary(SINGLE_BYTE_RANKS | {b"ab": 100_000})
    assert collect_sorted_rows(
        bpe.encode(spark.sql("SELECT 1 AS doc_id, 'abc' AS text"), large_id_vocab)
    ) == [(1, [100_000, 99])]


def test_decode_replaces_unknown_ids_and_preserves_other_columns(spark):
    encoded = spark.sql(
        "VALUES (1, array(104, 999, NULL, 105), 'a', 0), (2, array(), 'b', 0), (NULL, NULL, NULL, 0)"
        " AS encoded(row, ids, bytes, decoded)"
    )
    assert collect_sorted_rows(bpe.decode(encoded, Vocabulary(SINGLE_BYTE_RANKS))) == [
        (None, None, b""),
        (1, "a", "h��i".encode()),
        (2, "b", b""),
    ]


def test_round_trip_does_not_shuffle_by_block_or_token_id(
    spark, small_folder, vocabulary
):
    plan = final_plan(
        bpe.decode(
            bpe.encode(corpus.documents(spark, small_folder), vocabulary), vocabulary
        )
    )
    assert "Bucketed: true" in plan
    assert "hashpartitioning(block" not in plan
    assert "hashpartitioning(id" not in plan


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
