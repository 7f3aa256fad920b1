"""Tests for the attention model against a per-token reference, and for base and model document scores."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridframe.llm.attention import (
    STRIDE,
    AttentionModel,
    Lanes,
    _Batch,
    _unpack_layers,
    _tables,
)
from gridframe.llm.lm_scoring import score_documents
from gridframe.llm.queries import language_model_scores, subwords
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, read_table, records, collect_tuples

VOCAB_SIZE = 90
EOS_TOKEN_ID = VOCAB_SIZE - 1
BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    model = AttentionModel.untrained(rng.exponential(size=VOCAB_SIZE) ** 3)
    return replace(model, weights=rng.normal(0, 0.4, model.weights.shape))


def generate_token_sequences(*lengths: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(2)
    return np.concatenate(
        [
            [*rng.integers(0, EOS_TOKEN_ID, length - 1), EOS_TOKEN_ID]
            for length in lengths
        ]
    ), np.array(lengths)


def probabilities_in_rank_range(
    model: AttentionModel, state: np.ndarray, low: int, high: int
) -> list[float]:
    if high - low == 1:
        return [1.0]
    cumulative = model.tree.reached
    split = min(
        range(low + 1, high),
        key=lambda i: abs(2 * cumulative[i] - cumulative[low] - cumulative[high]),
    )
    left_weight = (cumulative[split] - cumulative[low]) * math.exp(
        _tables(model.weights)[0][split] @ state
    )
    left_prob = left_weight / (left_weight + cumulative[high] - cumulative[split])
    branches = ((left_prob, low, split), (1 - left_prob, split, high))
    return [
        branch_prob * prob
        for branch_prob, *bounds in branches
        for prob in probabilities_in_rank_range(model, state, *bounds)
    ]


def next_token_probabilities(model: AttentionModel, prefix: list[int]) -> np.ndarray:
    layers = _unpack_layers(model.weights)
    inputs = [EOS_TOKEN_ID, *prefix]
    context = model.weights[-VOCAB_SIZE:][
        inputs[max(len(prefix) // STRIDE - 1, 0) * STRIDE :]
    ]
    attention = np.exp(
        context @ (context[-1] @ layers["query"])
        + layers["distance"][: len(context)][::-1]
    )
    state = np.concatenate([context[-1], attention @ context / attention.sum()])
    exp_logits = np.exp(state @ layers["output"] + layers["bias"])
    classes = zip(exp_logits / exp_logits.sum(), pairwise(model.tree.edges.tolist()))
    probs_by_rank = [
        class_prob * prob
        for class_prob, bounds in classes
        for prob in probabilities_in_rank_range(model, state, *bounds)
    ]
    return np.array(probs_by_rank)[model.tree.ranks]


def bigram_log10(
    train_texts: list[list[int]], eval_texts: list[list[int]], vocab_size: int
) -> float:
    """Return the log10 probability of `eval_texts` under a bigram model with Witten-Bell smoothing."""
    bigrams = Counter(
        pair for text in train_texts for pair in pairwise([vocab_size - 1, *text])
    )
    unigrams = Counter(token for text in train_texts for token in text)
    distinct_successors = Counter(prev for prev, _ in bigrams)
    smoothed_total = unigrams.total() + 0.01 * vocab_size

    def probability(prev: int, token: int) -> float:
        unigram_prob = (unigrams[token] + 0.01) / smoothed_total
        weight = max(distinct_successors[prev], 1)
        return (bigrams[prev, token] + weight * unigram_prob) / (
            unigrams[prev] + weight
        )

    return sum(
        math.log10(probability(*pair))
        for text in eval_texts
        for pair in pairwise([vocab_size - 1, *text])
    )


def reference_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized = [
        (doc_id, is_held_out(doc_id), [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = [
        sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        for *_, tokens in tokenized
    ]
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score,
        )
        for (doc_id, held_out, tokens), score in zip(tokenized, scores)
    ]


def test_windows_score_each_token_once_using_only_preceding_tokens(network):
    ids, lengths = generate_token_sequences(1, 16, 17, 300, 2, 5000)
    expected = []
    for sequence in np.split(ids, np.cumsum(lengths)[:-1]):
        for i, token in enumerate(sequence):
            probs = next_token_probabilities(network, sequence[:i].tolist())
            assert math.isclose(probs.sum(), 1)
            expected.append(math.log10(probs[token]))
    assert network.token_log10(ids, lengths) == pytest.approx(expected)


def test_large_logits_are_numerically_stable_in_float32(network):
    weights = network.weights.copy()
    sequences = generate_token_sequences(40, 3, 200)
    _unpack_layers(weights)["bias"][:] += 200
    _unpack_layers(weights)["query"][:] *= 40
    distributions = [
        next_token_probabilities(
            replace(network, weights=weights), sequences[0][:i].tolist()
        )
        for i in range(40)
    ]
    scores = replace(network, weights=weights.astype(np.float32)).token_log10(
        *sequences
    )
    assert np.isfinite(scores).all()
    assert scores[:40] == pytest.approx(
        [math.log10(probs[token]) for probs, token in zip(distributions, sequences[0])],
        abs=1e-3,
    )


def test_gradient_matches_finite_differences(network):
    sequences = generate_token_sequences(3, 150, 40)
    rng = np.random.default_rng(3)
    lanes = Lanes.of(*sequences)
    rows, gradient = _Batch(network.weights, network.tree, len(lanes.real)).gradient(
        lanes
    )
    for row, row_gradient in zip(rows, gradient):
        step = np.zeros_like(network.weights)
        step[row] = 1e-6 * rng.normal(size=len(row_gradient))
        score_plus, score_minus = (
            replace(network, weights=network.weights + s).token_log10(*sequences).sum()
            for s in (step, -step)
        )
        assert (score_minus - score_plus) * math.log(10) / 2 == pytest.approx(
            row_gradient @ step[row], abs=1e-10
        )


def test_attention_learns_dependencies_beyond_previous_token():
    def make_copy_task(seed: int) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.random.default_rng(seed).integers(0, 8, (4000, 5))
        return np.column_stack(
            [tokens, tokens, tokens, np.full(4000, EOS_TOKEN_ID)]
        ).ravel(), np.full(4000, 16)

    model = AttentionModel.untrained(np.bincount(make_copy_task(1)[0]))
    model = replace(
        model,
        weights=model.trained_weights(*make_copy_task(1), rate=0.3, min_steps=500),
    )
    assert (10 ** model.token_log10(*make_copy_task(2))).reshape(-1, 16)[
        :, 5:14
    ].mean() > 0.6


def test_attention_distinguishes_tokens_in_same_class():
    def make_copy_task(seed: int) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.random.default_rng(seed).integers(0, 8, 20_000)
        return np.column_stack(
            np.broadcast_arrays(tokens, 8, tokens, EOS_TOKEN_ID)
        ).ravel(), np.full(len(tokens), 4)

    model = AttentionModel.untrained(
        np.concatenate([np.ones(8), np.full(VOCAB_SIZE - 8, 2)]) ** 20
    )
    assert len(set(model.tree.classes[:8])) == 1
    model = replace(
        model,
        weights=model.trained_weights(*make_copy_task(1), rate=0.3, min_steps=1000),
    )
    assert (10 ** model.token_log10(*make_copy_task(2))).reshape(-1, 4)[
        :, 2
    ].mean() > 0.9


def test_training_handles_texts_with_only_singleton_class_tokens():
    ids = np.full(3, EOS_TOKEN_ID)
    lengths = np.ones(3, np.int64)
    model = AttentionModel.untrained(np.bincount(ids))
    trained = replace(
        model, weights=model.trained_weights(ids, lengths, rate=0.3, min_steps=1)
    )
    assert model.tree.paths.depths[EOS_TOKEN_ID] == 0
    assert (model.text_log10(ids, lengths) < trained.text_log10(ids, lengths)).all()


def test_long_word_is_bpe_encoded_without_chunking():
    vocabulary = subwords()
    word = ("x" + "internationalisation" * 20).encode()
    ranks = vocabulary._encoding._mergeable_ranks
    parts = [bytes([byte]) for byte in b" " + word]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    (packed,) = vocabulary.encode(pa.array([word])).to_pylist()
    assert np.frombuffer(packed, vocabulary.dtype).tolist() == [
        ranks[part] for part in parts
    ]


def test_edge_case_base_scores_are_exact_regardless_of_broadcast_limit(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id % 5, 30)) for doc_id in range(12)),
    ]
    expected = reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 2
    )
    results = [
        score_documents(
            documents(spark, rows, num_partitions),
            F.pmod("doc_id", 3) == 2,
            subwords(),
            frequent_bytes=limit,
        )
        for num_partitions, limit in ((1, 0), (4, 1_200))
    ]
    for result in results:
        assert_rows_equal(result.select(*BASE_COLUMNS), expected)
        assert all(
            row["score"] < 0 and row["n_subwords"] >= row["n_tokens"]
            for row in records(result)
        )
    assert_rows_equal(
        results[0].select("doc_id", "score"),
        collect_tuples(results[1].select("doc_id", "score")),
        tolerance=1e-6,
    )


def test_subword_distribution_is_uniform_without_training_data(spark):
    scored = score_documents(
        documents(spark, ["The  the\nTHE", None]), F.lit(True), subwords()
    )
    log_prob = -math.log10(subwords().end_id + 1)
    assert_rows_equal(
        scored,
        [
            (0, True, 4, 0, 0, 0.0, 4 * log_prob, 4),
            (1, True, 1, 0, 0, 0.0, log_prob, 1),
        ],
        tolerance=1e-6,
    )


def test_held_out_texts_outscore_shuffled_copies_and_do_not_affect_training(spark):
    rng = random.Random(4)
    grammar = (
        ["the", "a"],
        ["red", "old", "big"],
        ["cat", "dog", "man"],
        ["runs", "sits"],
    )
    texts = [" ".join(rng.choice(words) for words in grammar * 10) for _ in range(410)]
    shuffled = [" ".join(rng.sample(text.split(), 40)) for text in texts[400:]]

    def score_texts(corpus: list[str]) -> dict[int, float]:
        scored = score_documents(
            documents(spark, corpus), F.col("doc_id") >= 400, subwords()
        )
        return dict(collect_tuples(scored.select("doc_id", "score")))

    combined_scores = score_texts(texts + shuffled)
    baseline_scores = score_texts(texts)
    assert all(
        combined_scores[doc_id] > combined_scores[doc_id + 10] + 10
        for doc_id in range(400, 410)
    )
    assert baseline_scores == pytest.approx(
        {doc_id: combined_scores[doc_id] for doc_id in baseline_scores}
    )


def test_report_matches_reference_and_beats_bigram_on_held_out_texts(spark, tables):
    rows = [(row["doc_id"], row["text"]) for row in read_table(tables, "documents")]
    report = language_model_scores(spark, tables)
    assert_rows_equal(
        report.select(*BASE_COLUMNS),
        reference_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
        ),
    )
    score_per_subword = dict(
        collect_tuples(
            report.groupBy("held_out").agg(F.sum("score") / F.sum("n_subwords"))
        )
    )
    assert (
        -2.3
        < score_per_subword[True]
        == pytest.approx(score_per_subword[False], rel=0.1)
    )

    vocabulary = subwords()
    splits = {True: [], False: []}
    for doc_id, text in rows:
        packed = vocabulary.encode(pa.array(text.encode().lower().split())).to_pylist()
        ids = np.frombuffer(b"".join(packed), vocabulary.dtype).tolist()
        splits[zlib.crc32(str(doc_id).encode()) % 5 == 1].append(
            [*ids, vocabulary.end_id]
        )
    bigram_score = bigram_log10(splits[False], splits[True], vocabulary.end_id + 1)
    assert score_per_subword[True] > bigram_score / sum(map(len, splits[True]))
