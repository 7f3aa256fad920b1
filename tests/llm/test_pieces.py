"""Tests that the backtracking tokenizer matches the sentencepiece library."""

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gridframe.llm import piece_model
from gridframe.llm.piece_model import PieceModel
from gridframe.llm.pieces import decode, encode, round_trip
from gridframe.llm.queries import PIECE_MODEL, sentencepiece_round_trip
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, make_dataframe, read_table, records

FRAGMENTS = [*" ▁\n\r\ta-=é漢\U000e0001", "  ", "aa", "the", "ing", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@settings(max_examples=1500, deadline=None, database=None)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_encode_and_decode_match_sentencepiece_for_arbitrary_text(model, library, text):
    ids = model.encode(text)
    assert ids.tolist() == library.encode(text)
    assert model.decode(ids) == library.decode(ids.tolist())


@settings(max_examples=500, deadline=None, database=None)
@given(
    ids=st.lists(
        st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705), max_size=12
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    assert model.decode(np.array(ids, int)) == library.decode(ids)


@pytest.mark.parametrize("unit", [" ", "a", "ab", "-", "=", " x"])
def test_merge_ties_in_repeated_text_resolve_left_to_right(model, library, unit):
    for count in [*range(1, 70), 5_000]:
        assert model.encode(unit * count).tolist() == library.encode(unit * count)


def test_backtracking_matches_bpe_when_greedy_longest_match_fails(model, library):
    words = [f" {word}" for word in generate_text(1, 500).split()]
    assert [model.split(word) for word in words] == [
        model.merge(word) for word in words
    ]

    def has_longer_first_piece(word: str) -> bool:
        first_length = len(model.split(word)[0])
        return any(
            library.piece_to_id("▁" + word[1:size])
            for size in range(first_length + 1, len(word) + 1)
        )

    assert any(map(has_longer_first_piece, words))


def test_full_cache_does_not_change_encoding(monkeypatch, path, library):
    monkeypatch.setattr(piece_model, "MEMO_ENTRIES", 8)
    assert PieceModel.load(path).encode(
        generate_text(2, 300)
    ).tolist() == library.encode(generate_text(2, 300))


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="merge-type"):
        PieceModel(b"")


def test_encodes_and_decodes_edge_case_rows_on_spark(spark, model, library):
    docs = documents(spark, EDGE_CASE_ROWS)
    for result in (round_trip(docs, model), decode(encode(docs, model), model)):
        rows = records(result)
        assert len(rows) == len(EDGE_CASE_ROWS)
        for row in rows:
            assert row["token_ids"] == library.encode(row["text"] or "")
            assert row["decoded"] == library.decode(row["token_ids"])


def test_decode_handles_missing_and_out_of_range_ids(spark, model):
    tokens_df = make_dataframe(
        spark,
        "n int, token_ids array<int>",
        [(1, None), (2, []), (3, [264, None, -1, 32_000])],
    )
    assert_rows_equal(
        decode(tokens_df, model).select("n", "decoded"),
        [(1, ""), (2, ""), (3, "a ⁇  ⁇  ⁇ ")],
    )


def test_report_has_expected_digests_for_every_document(spark, tables, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row["doc_id"], library.encode(row["text"] or ""))
        for row in read_table(tables, "documents")
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert_rows_equal(sentencepiece_round_trip(spark, tables), expected)
