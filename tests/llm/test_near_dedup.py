"""Tests for MinHash near-duplicate detection against exact all-pairs comparison."""

import math
import random

import numpy as np
import pytest

from gridframe.llm.minhash import (
    MinHash,
    min_required_matches,
    posterior_above,
    tune_bands,
)
from gridframe.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from gridframe.llm.queries import near_duplicates
from gridframe.llm.text import TextBlock
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    append_word_marks,
    brute_force_components,
    jaccard_at_least,
    generate_text,
    shingle_set,
)
from tests.support import assert_rows_equal, run_duckdb_query, collect_tuples


def compute_sketches(minhash: MinHash, texts: list[str]) -> np.ndarray:
    words = TextBlock([text.encode() for text in texts]).tokens()
    sketches = minhash.sketches(
        *minhash.shingle_hashes(words.hashes(), words.bounds[:-1], words.counts)
    )
    return np.array([np.frombuffer(sketch, np.uint8) for sketch in sketches])


@pytest.mark.parametrize(
    "threshold, miss", [(0.8, 1e-3), (0.85, 1e-6), (0.5, 0.01), (1, 0.01)]
)
def test_banding_and_pruning_meet_false_negative_bound_at_threshold(threshold, miss):
    bands, rows = tune_bands(threshold, miss, 40)
    assert bands <= 40 and (1 - threshold**rows) ** bands <= miss
    pruned_counts = range(min_required_matches(threshold, 64, miss))
    assert (
        pruned_counts
        and sum(
            math.comb(64, k) * threshold**k * (1 - threshold) ** (64 - k)
            for k in pruned_counts
        )
        <= miss
    )


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**25 * (1 - similarity) ** 7
    assert posterior_above(0.8, 25, 32) == pytest.approx(
        density[similarity >= 0.8].sum() / density.sum()
    )


def test_hash_match_rates_have_binomial_mean_and_variance():
    texts = [generate_text(seed, 100) for seed in range(400)]
    prefixes = [" ".join(text.split()[:51]) for text in texts]
    signatures = compute_sketches(MinHash(3, 0.85, 1e-6), texts + prefixes).view("<u2")
    match_rates = (signatures[:400] == signatures[400:]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.5, abs=0.005)
    assert match_rates.std() == pytest.approx(
        math.sqrt(0.25 / signatures.shape[1]), rel=0.15
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    minhash = MinHash(3, 0.85, 1e-6)
    text = generate_text(1, 200)
    sketches = compute_sketches(
        minhash,
        [
            text,
            append_word_marks(text, 20, 60, 100, 140, 180),
            append_word_marks(text, *range(0, 200, 7)),
        ],
    )
    assert minhash.plausible(sketches, np.array([0, 0]), np.array([2, 1])).tolist() == [
        1
    ]


def test_groups_match_brute_force_with_many_pairs_near_threshold(spark):
    rng = random.Random(3)
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    texts = [
        append_word_marks(
            base_text, *rng.sample(range(120), rng.randint(1, 5)), mark=f"q{n % 3}"
        )
        for n in range(250)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [" ".join(generate_text(3, 22).split()[:count]) for count in (22, 19)] + [
        generate_text(4, 22),
        generate_text(4, 18),
    ]
    texts += [generate_text(5, 40)] * 60 + [
        "Two  WORDS",
        "two words\n",
        "two",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    rng.shuffle(texts)
    shingle_sets = [shingle_set(text, 3) for text in texts]
    roots = brute_force_components(shingle_sets, jaccard_at_least(85))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]
    assert_rows_equal(
        near_duplicate_groups(documents(spark, texts), width=3, threshold=0.85),
        expected,
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    duplicates = [
        (108, append_word_marks(generate_text(107, 120_000), 119_999)),
        (None, "ONE"),
        (105, "One  id"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + duplicates)
    expected = [(doc_id, doc_id, True) for doc_id, _ in EDGE_CASE_ROWS] + [
        (108, 107, False),
        (None, 103, False),
        (105, 105, True),
    ]
    assert_rows_equal(near_duplicate_groups(docs).drop("n_shingles"), expected)
    deduped = collect_tuples(drop_near_duplicates(docs))
    assert len(deduped) == len(set(EDGE_CASE_ROWS)) and set(deduped) ^ set(
        EDGE_CASE_ROWS
    ) in (set(), {(105, "one id"), (105, "One  id")})


def test_report_matches_duckdb_query(spark, tables):
    columns, rows = run_duckdb_query(tables, "near_duplicates")
    report = near_duplicates(spark, tables)
    assert report.columns == columns and not all(row[-1] for row in rows)
    assert_rows_equal(report, rows)
