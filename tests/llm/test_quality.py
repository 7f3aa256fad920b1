"""Tests for the quality rules and the additive classifier."""

import math
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridframe.llm.additive_model import AdditiveModel, BoostingConfig
from gridframe.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    text_features,
)
from gridframe.llm.quality_rules import (
    PSEUDO_COUNT,
    STATISTICS,
    apply_quality_rules,
    filter_labelled_good,
)
from gridframe.llm.queries import held_out, quality_rule_verdicts, quality_scores, read
from gridframe.llm.text import TextBlock
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    read_table,
    records,
    collect_tuples,
)

HIGH_QUALITY_TEXTS = [generate_text(seed, 80) for seed in range(40)]
# Synthetic low-quality text: ordinary words followed by symbols.
LOW_QUALITY_TEXTS = [
    generate_text(seed, 80).replace(" ", "### ") for seed in range(40, 60)
]


def labels(spark, rows):
    return make_dataframe(spark, "doc_id long, quality int", rows)


def reference_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a a a a b"),
        (2, "x\n \nx\n \nx \n<é>"),
        (3, "a a a a a"),
    ]
    docs = documents(spark, rows)
    stats_df = apply_quality_rules(docs, docs).select("doc_id", *STATISTICS)
    assert_rows_equal(
        stats_df, [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    )


def test_only_base_rules_apply_without_trusted_text(spark):
    phrase = generate_text(1, 5)
    texts = [
        generate_text(2, 9),
        generate_text(2, 10),
        f"{phrase} {generate_text(3, 40)} {phrase}",
        f"{phrase} {generate_text(3, 39)} {phrase}",
        None,
    ]
    verdicts_df = apply_quality_rules(documents(spark, texts), documents(spark, []))
    expected = [
        (doc_id, failed, not failed, 0.0)
        for doc_id, failed in enumerate([True, False, False, True, True])
    ]
    assert_rows_equal(
        verdicts_df.select("doc_id", "base_failed", "kept", "log_ratio"), expected
    )


def test_log_ratio_matches_unhashed_ngram_reference(spark):
    texts = ["The cat sat, the cat ran.", "the dog sat", "$$$ buy $$$ now", "x"]

    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"[a-z]+|[^a-z ]+", text.lower())
        return tokens + list(zip(tokens, tokens[1:]))

    trusted, raw = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    scale = trusted.total() / raw.total()
    weights = {
        ngram: math.log(
            (trusted[ngram] + PSEUDO_COUNT) / (raw[ngram] * scale + PSEUDO_COUNT)
        )
        for ngram in raw
    }
    verdicts_df = apply_quality_rules(
        documents(spark, texts), documents(spark, texts[:2])
    )
    expected = [
        (doc_id, float(np.mean([weights[ngram] for ngram in extract_ngrams(text)])))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(verdicts_df.select("doc_id", "log_ratio"), expected)


def test_rules_reject_low_quality_text_and_keep_unseen_high_quality_text(spark):
    docs = documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    labels_df = labels(
        spark,
        [
            *((doc_id, 1) for doc_id in range(20)),
            (45, 1),
            (45, 0),
            (46, None),
            (None, 1),
        ],
    )
    verdicts_df = apply_quality_rules(docs, filter_labelled_good(docs, labels_df))
    assert_rows_equal(
        verdicts_df.where("kept").select("doc_id"),
        [(doc_id,) for doc_id in range(len(HIGH_QUALITY_TEXTS))],
    )


def test_verdict_report_matches_reference_statistics_and_labels(spark, tables):
    report = quality_rule_verdicts(spark, tables)
    expected = [
        (row["doc_id"], *reference_statistics(row["text"]))
        for row in read_table(tables, "documents")
    ]
    assert_rows_equal(report.select("doc_id", *STATISTICS), expected)
    labelled_rows = records(
        report.where(~F.col("base_failed")).join(
            read(spark, tables, "labels").dropna(), "doc_id"
        )
    )
    assert np.mean([row["kept"] == row["quality"] for row in labelled_rows]) > 0.98


def test_pairwise_terms_learn_interaction_that_main_effects_miss():
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    targets = (features[:, 1] * features[:, 3] > 0).astype(float)

    def accuracy(model: AdditiveModel) -> float:
        return np.mean((model.score(features[3000:]) >= 0.5) == targets[3000:])

    pairwise_model, main_effects_model = (
        AdditiveModel(features[:3000], targets[:3000], BoostingConfig(pairs=n_pairs))
        for n_pairs in (1, 0)
    )
    assert (1, 3) in pairwise_model.tables
    assert accuracy(pairwise_model) > 0.93 and accuracy(main_effects_model) < 0.6


def test_main_effect_fits_nonlinear_function():
    rng = np.random.default_rng(2)
    features = rng.uniform(-3, 3, (20_000, 1))
    probs = 1 / (1 + np.exp(-2 * np.cos(features[:, 0])))
    model = AdditiveModel(features, (rng.random(len(probs)) < probs).astype(float))
    assert np.abs(model.score(features) - probs).mean() < 0.03


def test_classifier_handles_edge_case_rows_and_labels(spark):
    docs = documents(
        spark, [*enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS), *EDGE_CASE_ROWS]
    )
    valid_labels = [
        (doc_id, int(doc_id < len(HIGH_QUALITY_TEXTS))) for doc_id in range(0, 60, 2)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (3, 7),
        (104, 0),
        (104, 1),
        (105, 1),
        (100, 0),
        (999, 0),
    ]
    rows = records(
        score_quality(
            docs,
            fit_quality_model(docs, labels(spark, valid_labels + edge_case_labels)),
        )
    )
    assert len(rows) == 60 + len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert all(
        row["predicted"] == (row["text"] in HIGH_QUALITY_TEXTS)
        for row in rows
        if row["text"] in HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS
    )


@pytest.mark.parametrize(
    "marks, predicted", [([], 1), ([(0, 1), (1, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_empty_or_single_class_labels_give_constant_prediction(spark, marks, predicted):
    docs = documents(spark, HIGH_QUALITY_TEXTS[:3] + LOW_QUALITY_TEXTS[:3])
    scored_df = score_quality(docs, fit_quality_model(docs, labels(spark, marks)))
    assert_rows_equal(scored_df.select("predicted").distinct(), [(predicted,)])


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = labels(
        spark, [(doc_id, 1) for doc_id in range(len(HIGH_QUALITY_TEXTS))]
    )
    models = [
        fit_quality_model(
            documents(spark, HIGH_QUALITY_TEXTS, partitions), labels_df, max_rows=9
        )
        for partitions in (1, 5)
    ]
    assert models[0].intercept == pytest.approx(math.log(9 + 1))
    assert all(
        np.array_equal(table, models[1].tables[term])
        for term, table in models[0].tables.items()
    )


def test_score_report_is_accurate_on_holdout_without_label_leakage(
    spark, tables, tmp_path
):
    labels_df = read(spark, tables, "labels")
    report = quality_scores(spark, tables)
    holdout_rows = records(report.where("held_out").join(labels_df.dropna(), "doc_id"))
    assert np.mean([row["predicted"] == row["quality"] for row in holdout_rows]) > 0.96

    flipped = F.when(held_out(3), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read(spark, tables, "documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(quality_scores(spark, str(tmp_path)), collect_tuples(report))


def test_batch_features_match_per_text_reference(tables):
    def compute_reference_features(text: str) -> dict[str, float]:
        words = text.encode().split()
        lines = [line for line in text.encode().split(b"\n") if line]
        chars = b"".join(words).decode()
        nonblank_lines = [line for line in lines if line.split()]
        ngram_counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {
            i + offset
            for i in range(len(words) - 4)
            if ngram_counts[tuple(words[i : i + 5])] > 1
            for offset in range(5)
        }
        char_classes = {
            "symbols": "#*$%&|<>",
            "upper_case": string.ascii_uppercase,
            "digits": string.digits,
        }
        char_classes |= {"punctuation": string.punctuation, "exclamations": "!?"}
        counts = {
            name: (sum(map(chars.count, char_class)), chars)
            for name, char_class in char_classes.items()
        } | {
            "beyond_ascii": (sum(not char.isascii() for char in chars), chars),
            "word_length": (len(chars), words),
            "short_words": (sum(len(word) <= 3 for word in words), words),
            "long_words": (sum(len(word) >= 15 for word in words), words),
            "sentence_ends": (sum(word.endswith(b".") for word in words), words),
            "commas": (sum(word.endswith(b",") for word in words), words),
            "distinct_words": (len(set(words)), words),
            "doubled_words": (
                sum(word == next_word for word, next_word in pairwise(words)),
                words,
            ),
            "repeated_runs": (len(repeated), words),
            "line_length": (len(words), lines),
            "duplicate_lines": (len(nonblank_lines) - len(set(nonblank_lines)), lines),
            "finished_lines": (sum(line.endswith(b".") for line in lines), lines),
        }
        return {"words": len(words)} | {
            name: count / max(len(units), 1) for name, (count, units) in counts.items()
        }

    texts = [text or "" for _, text in EDGE_CASE_ROWS[:-1]] + [
        row["text"] or "" for row in read_table(tables, "documents")
    ]
    features = text_features(TextBlock([text.encode() for text in texts]))
    for i, text in enumerate(texts):
        assert {name: values[i] for name, values in features.items()} == pytest.approx(
            compute_reference_features(text)
        )


def test_boosting_and_scoring_match_recursive_tree_reference():
    rng = np.random.default_rng(5)
    features = rng.integers(0, 9, (300, 3)).astype(float)
    targets = (features[:, 0] * features[:, 1] + rng.normal(0, 6, 300) > 14).astype(
        float
    )

    def fit_predict_tree(
        values: np.ndarray, mask: np.ndarray, probs: np.ndarray, depth: int
    ) -> np.ndarray:
        def compute_newton_terms(node_mask: np.ndarray) -> tuple[float, float]:
            return (targets - probs)[node_mask].sum(), (probs * (1 - probs))[
                node_mask
            ].sum() + 2

        splits = [
            (mask & (values <= threshold), mask & (values > threshold))
            for threshold in np.unique(values[mask])[:-1]
        ]
        if not depth or not splits:
            return mask * np.divide(*compute_newton_terms(mask))
        best_split = max(
            splits,
            key=lambda split: sum(
                gradient**2 / hessian
                for gradient, hessian in map(compute_newton_terms, split)
            ),
        )
        return sum(
            fit_predict_tree(values, child_mask, probs, depth - 1)
            for child_mask in best_split
        )

    log_odds = np.full(300, math.log((targets.sum() + 1) / (301 - targets.sum())))
    for values in [*features.T] * 5:
        log_odds += 0.1 * fit_predict_tree(
            values, np.ones(300, bool), 1 / (1 + np.exp(-log_odds)), 2
        )
    main_effects_model = AdditiveModel(
        features, targets, BoostingConfig(rounds=5, pairs=0)
    )
    assert main_effects_model.score(features) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )

    pairwise_model = AdditiveModel(features, targets, BoostingConfig(rounds=5, pairs=1))
    ((pair, table),) = [
        entry for entry in pairwise_model.tables.items() if len(entry[0]) == 2
    ]
    log_odds += [
        table[int(row[pair[0]]) // 4, int(row[pair[1]]) // 4] for row in features
    ]
    assert pair == (0, 1) and pairwise_model.score(features) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
