"""Score document quality with an additive model that uses only text features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.additive_model import AdditiveModel, BoostingConfig
from gridframe.llm.quality_rules import text_statistics
from gridframe.llm.tasks import add_columns, share
from gridframe.llm.text import (
    LINE_CONTENT,
    TextBlock,
    byte_mask_table,
    segment_sums,
    find_repeated_hashes,
    sliding_windows,
)
from gridframe.llm.workspace import checkpoint_and_cleanup

MAX_TRAINING_ROWS = 100_000

_CHARACTER_CLASSES = {
    "upper_case": byte_mask_table(string.ascii_uppercase.encode()),
    "digits": byte_mask_table(string.digits.encode()),
    "punctuation": byte_mask_table(string.punctuation.encode()),
    "exclamations": byte_mask_table(b"!?"),
    "beyond_ascii": byte_mask_table(range(0xC0, 0x100)),
}


def text_features(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute each text's word count and per-character, per-word and per-line ratios, treating 0/0 as 0."""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = text_statistics(block)
    words = block.tokens()
    lines = block.tokens(LINE_CONTENT)
    data = np.frombuffer(block.data, np.uint8)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    last_bytes = data[words.ends - 1]
    bigram_starts, bigram_bounds = sliding_windows(words.bounds, 2)
    per_character = {"symbols": n_symbols} | {
        name: block.count(char_class) for name, char_class in _CHARACTER_CLASSES.items()
    }
    per_word = {
        "word_length": n_chars,
        "short_words": segment_sums(word_lengths <= 3, words.bounds),
        "long_words": segment_sums(word_lengths >= 15, words.bounds),
        "sentence_ends": segment_sums(last_bytes == ord("."), words.bounds),
        "commas": segment_sums(last_bytes == ord(","), words.bounds),
        "distinct_words": find_repeated_hashes(hashes, words.bounds)[1],
        "doubled_words": segment_sums(
            hashes[bigram_starts] == hashes[bigram_starts + 1], bigram_bounds
        ),
        "repeated_runs": n_repeat_words,
    }
    per_line = {
        "line_length": n_words,
        "duplicate_lines": n_dup_lines,
        "finished_lines": segment_sums(data[lines.ends - 1] == ord("."), lines.bounds),
    }
    feature_groups = (
        (per_character, n_chars),
        (per_word, n_words),
        (per_line, lines.counts),
    )
    ratios = {
        name: count / np.maximum(total, 1)
        for counts, total in feature_groups
        for name, count in counts.items()
    }
    return {"words": n_words, **ratios}


FEATURES = tuple(text_features(TextBlock([b""])))


def _feature_matrix(block: TextBlock) -> np.ndarray:
    return np.column_stack(list(text_features(block).values())).astype(np.float32)


def _sample_labels(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Return the mean label for each of the `max_rows` labelled ids with the lowest hashes."""
    valid_df = labels_df.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    mean_labels_df = checkpoint_and_cleanup(
        valid_df.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    )
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Prefilter so that the input to the final sort is proportional to the sample size.
    candidates_df = mean_labels_df.where(
        hash_fraction <= (2 * max_rows + 100) / max(mean_labels_df.count(), 1)
    )
    return candidates_df.orderBy(hash_fraction, "doc_id").limit(max_rows)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to predict `quality` (0 or 1, joined on `doc_id`) from a hash sample of up to `max_rows` documents.

    Labels with a null id or any other value are ignored, and multiple labels for an id are averaged. Documents are
    deduplicated by id. The model's tables are keyed by indices into `FEATURES`.
    """

    def extract_features(block: TextBlock) -> list:
        return [
            pa.FixedSizeListArray.from_arrays(
                _feature_matrix(block).ravel(), len(FEATURES)
            )
        ]

    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(_sample_labels(labels_df, max_rows)), "doc_id"
    )
    features_df = add_columns(labelled_df, extract_features, "features array<float>")
    sample = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel(features, sample["label"].to_numpy(), config)


def score_quality(
    docs_df: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`, which is 1 if `score >= threshold` and else 0.

    A null or empty text is scored with all features set to 0. No shuffle is required.
    """
    model_bc = share(docs_df.sparkSession, model)

    def score_block(block: TextBlock) -> list:
        scores = model_bc.value.score(_feature_matrix(block))
        return [scores, (scores >= threshold).astype(np.int32)]

    return add_columns(docs_df, score_block, "score double, predicted int")
