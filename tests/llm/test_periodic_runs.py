"""Tests for periodic runs and longest common extensions (LCE) against brute-force references."""

import random
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridframe.llm.extensions import DIFFERENCE_COVER, PERIOD, LCEIndex
from gridframe.llm.periodic_runs import collapse_runs, find_runs, compute_runs
from gridframe.llm.queries import read
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, read_table, records

# Concatenate short repeated patterns to produce many nested and overlapping runs.
REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 25)), max_size=5
).map(
    lambda patterns: [
        symbol for pattern, repeats in patterns for symbol in pattern * repeats
    ]
)


def reference_periodic_runs(
    words: list, min_length: int = 12
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(words, return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        matches = word_ids[period:] == word_ids[:-period]
        start = 0
        for is_match, group in groupby(
            matches.tolist() if matches.sum() >= period else []
        ):
            length = len(list(group)) + period
            if is_match and length >= max(min_length, 2 * period):
                run = words[start : start + length]
                if all(run[shift:] != run[:-shift] for shift in range(1, period)):
                    runs.append((start, length, period))
            start += length - period
    return sorted(runs, key=lambda run: (run[0], run[2]))


def assert_matches_reference(docs, texts: dict) -> None:
    rows = records(collapse_runs(docs))
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = reference_periodic_runs(words)
        removed_indices = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["text"] or "").encode().split() == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert (row["n_words"], row["n_repeated"]) == (len(words), len(removed_indices))


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None)
@given(REPETITIVE_SEQUENCES)
def test_lce_index_matches_dynamic_programming_table(symbols):
    symbols = np.array(symbols[:110] * 2, np.int32)
    size = len(symbols)
    table = np.zeros((size + 1, size + 1), int)
    for i in reversed(range(size)):
        table[i, :-1] = (symbols == symbols[i]) * (table[i + 1, 1:] + 1)
    left, right = np.nonzero(~np.eye(size + 1, dtype=bool))
    assert np.array_equal(LCEIndex(symbols).lengths(left, right), table[left, right])


@settings(max_examples=400, deadline=None, database=None)
@given(REPETITIVE_SEQUENCES, st.integers(1, 3), st.sampled_from([2, 5, 12, 40]))
def test_runs_match_brute_force(symbols, repeats, min_length):
    symbols = symbols * repeats
    actual = compute_runs(
        np.array(symbols, np.int32), np.array([0]), np.array([len(symbols)]), min_length
    )
    assert list(map(tuple, actual.tolist())) == reference_periodic_runs(
        symbols, min_length
    )


def test_collapse_preserves_first_period_and_whitespace(spark):
    texts = [
        "Title\n\n" + "buy now " * 6 + "buy\nend",
        "ha " * 11,
        "ha " * 11,
        "a A " * 6,
        "x x " * 12,
    ]
    expected = [
        (0, "Title\n\nbuy now\nend"),
        (1, texts[1]),
        (2, texts[2]),
        (3, "a A "),
        (4, "x x "),
    ]
    assert_rows_equal(
        collapse_runs(documents(spark, texts, partitions=1)).select("doc_id", "text"),
        expected,
    )


def test_runs_do_not_cross_document_boundaries(spark):
    rng, fibonacci = random.Random(1), ["a", "a b"]
    while len(fibonacci[-1]) < 1_500:
        fibonacci.append(f"{fibonacci[-1]}\n{fibonacci[-2]}")
    texts = [
        *fibonacci,
        *(" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)),
        *["a " * 12] * 3,
    ]
    texts += [
        f"{generate_text(1, 9)} {f'{generate_text(2, period)} ' * 2}{generate_text(3, 5)}"
        for period in (5, 6, 31, 62, 400)
    ]
    assert_matches_reference(documents(spark, texts), dict(enumerate(texts)))


def test_runs_match_reference_on_documents_table(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_table(tables, "documents")}
    assert_matches_reference(read(spark, tables, "documents"), texts)


def test_preserves_edge_case_rows_and_detects_long_runs_in_full(spark):
    repetitive_rows = [(1, "ha " * 200_000), (2, f"{generate_text(5, 50_000)}\n" * 3)]
    actual = find_runs(documents(spark, EDGE_CASE_ROWS + repetitive_rows))
    assert_rows_equal(
        actual.selectExpr("doc_id", "inline(runs)"),
        [(1, 0, 200_000, 1), (2, 0, 150_000, 50_000)],
    )
    assert_rows_equal(
        collapse_runs(documents(spark, EDGE_CASE_ROWS)).select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )
