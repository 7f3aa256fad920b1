"""Document quality filtering based on length and repetition rules and on similarity to a trusted sample.

The trusted documents and the full corpus are each modelled as a multinomial over hashed unigrams and bigrams (Xie et
al., 2023). A document's score is the mean log-likelihood ratio per n-gram between the two models.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.tasks import add_columns, share, iter_text_blocks
from gridframe.llm.text import (
    ALPHANUMERIC,
    NON_SPACE,
    TextBlock,
    byte_mask_table,
    coverage_mask,
    segment_sums,
    find_repeated_hashes,
    hash_ranges,
    mix64,
    sliding_windows,
)
from gridframe.llm.workspace import checkpoint_and_cleanup

NUM_BUCKETS = 2**17
PSEUDO_COUNT = 10
REPEAT_WIDTH = 5
MAX_BROADCAST_IDS = 1_000_000
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = byte_mask_table(b"#*$%&|<>")
# Leading UTF-8 bytes of non-whitespace characters.
_WORD_CHARACTERS = byte_mask_table(
    byte for byte in range(256) if NON_SPACE[byte] and byte >> 6 != 2
)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def text_statistics(block: TextBlock) -> list[np.ndarray]:
    """Compute the `STATISTICS` for each text.

    These count words, characters in words, symbols from `#*$%&|<>`, non-blank lines that duplicate an earlier line,
    and words covered by a 5-gram that occurs more than once in the text.
    """
    words = block.tokens()
    starts, bounds = sliding_windows(words.bounds, REPEAT_WIDTH)
    repeat_starts = starts[
        find_repeated_hashes(
            hash_ranges(words.hashes(), starts, starts + REPEAT_WIDTH), bounds
        )[0]
    ]
    return [
        words.counts,
        block.count(_WORD_CHARACTERS),
        block.count(_SYMBOLS),
        np.array([_count_duplicate_lines(text) for text in block.texts]),
        segment_sums(
            coverage_mask(len(words), repeat_starts, repeat_starts + REPEAT_WIDTH),
            words.bounds,
        ),
    ]


def hashed_ngrams(
    block: TextBlock, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (bucket ids, per-text bounds) for unigrams and for bigrams. Runs of punctuation also count as tokens."""
    block = block.lower()
    char_classes = block.mask(NON_SPACE).view(np.int8) + block.mask(ALPHANUMERIC).view(
        np.int8
    )
    transitions = np.flatnonzero(np.diff(char_classes, prepend=np.int8(0)) != 0)
    start_idx = np.flatnonzero(char_classes[transitions])
    tokens = block.spans(transitions[start_idx], transitions[start_idx + 1])
    hashes, (bigram_starts, bigram_bounds) = tokens.hashes(), sliding_windows(
        tokens.bounds, 2
    )
    ngrams = [
        (hashes, tokens.bounds),
        (mix64(3 * hashes[bigram_starts] + hashes[bigram_starts + 1]), bigram_bounds),
    ]
    return [
        (((ngram_hashes >> 32) * n_buckets >> 32).view(np.int64), bounds)
        for ngram_hashes, bounds in ngrams
    ]


def count_ngrams(docs_df: DataFrame, n_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count n-grams per bucket over all texts. Each task emits at most one row per bucket, regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for (block,) in iter_text_blocks(batches):
            for bucket_ids, _ in hashed_ngrams(block, n_buckets):
                np.add.at(counts, bucket_ids, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def log_ratios(trusted_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of trusted to raw probability per bucket, or all zeros if either input has no counts.

    Trusted counts are smoothed by adding `PSEUDO_COUNT`, and raw counts are smoothed in the same proportion, so a
    bucket too rare to be expected in the trusted sample has a neutral effect on a text's score.
    """
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(len(raw_counts))
    return np.log(
        (trusted_counts + PSEUDO_COUNT)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + PSEUDO_COUNT)
    )


def filter_labelled_good(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return documents whose minimum `quality` label is 1, using a broadcast join for up to `MAX_BROADCAST_IDS` ids."""
    ids_df = checkpoint_and_cleanup(
        labels_df.groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"))
        .where("lowest = 1")
        .select("doc_id")
    )
    return docs_df.join(
        F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df,
        "doc_id",
        "left_semi",
    )


def apply_quality_rules(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    min_log_ratio: float = -0.25,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    n_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Add the `STATISTICS`, `log_ratio`, `base_failed` (too short or too repetitive) and `kept` columns.

    A document is kept if it passes the basic rules and its `log_ratio` is at least `min_log_ratio`. There is no
    sampling, so identical texts get identical results. Null and empty texts have zero counts and a log ratio of 0,
    and fail as too short. If there is no trusted text, all log ratios are 0 and only the basic rules apply.
    """
    log_ratios_bc = share(
        docs_df.sparkSession,
        log_ratios(
            count_ngrams(trusted_df, n_buckets), count_ngrams(docs_df, n_buckets)
        ),
    )

    def evaluate_rules(block: TextBlock) -> list:
        statistics = text_statistics(block)
        ngrams = hashed_ngrams(block, n_buckets)
        log_ratio_sum = sum(
            segment_sums(log_ratios_bc.value[bucket_ids], bounds)
            for bucket_ids, bounds in ngrams
        )
        log_ratio = log_ratio_sum / np.maximum(
            sum(np.diff(bounds) for _, bounds in ngrams), 1
        )
        n_words = statistics[0]
        n_repeat_words = statistics[-1]
        base_failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        return [
            *statistics,
            log_ratio,
            base_failed,
            ~base_failed & (log_ratio >= min_log_ratio),
        ]

    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    return add_columns(
        docs_df,
        evaluate_rules,
        f"{stats_schema}, log_ratio double, base_failed boolean, kept boolean",
    )
