"""Exact word counts for a corpus, and a smoothed unigram score based on them.

The most frequent words are broadcast, up to a fixed size limit. The remaining words are looked up with a join, which
avoids skew because the hot keys have already been removed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.tasks import flat_map_blocks
from gridframe.llm.text import TextBlock, sizes_to_bounds, segment_sums
from gridframe.llm.workspace import Workspace

# Each distinct word is processed once per block, so large blocks are more efficient.
WORD_BLOCK_BYTES = 2**23
FREQUENT_BYTES = 2**23
SMOOTHING = 0.5

_ENTRY_OVERHEAD_BYTES = 12


def dictionary_encode_words(
    block: TextBlock,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct ASCII-lowercased words, each token's dictionary index, and per-text token bounds."""
    words = block.tokens()
    offsets = sizes_to_bounds(words.ends - words.starts)
    data = block.data.lower().translate(None, b" \t\n\v\f\r")
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(words), buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.bounds


@dataclass(frozen=True)
class FrequentWords:
    """The broadcast lookup table of frequent word counts. `end_count` is the count of the end-of-text token."""

    words: pa.Array
    counts: np.ndarray
    end_count: int

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the frequent word table, or -1 for a rare word."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def look_up(
        self,
        frequent_idx: np.ndarray,
        vocab: pa.Array,
        word_ids: np.ndarray,
        bounds: np.ndarray,
    ) -> list:
        """Return the `LOOKED_UP` columns for the output of `dictionary_encode_words`.

        `n_known` and `log_counts` include only frequent words and the end-of-text token.
        """
        counts = np.append(self.counts, 0)[frequent_idx]
        log_counts = np.log10(counts + SMOOTHING) * (frequent_idx >= 0)
        is_rare = (frequent_idx < 0).take(word_ids)
        return [
            np.diff(bounds) + 1,
            segment_sums((counts > 0).take(word_ids), bounds) + (self.end_count > 0),
            segment_sums(log_counts.take(word_ids), bounds)
            + np.log10(self.end_count + SMOOTHING),
            pa.ListArray.from_arrays(
                sizes_to_bounds(segment_sums(is_rare, bounds)),
                vocab.take(word_ids[is_rare]),
            ),
        ]


class WordCounts:
    """Word counts from a DataFrame with `text` and `held_out` columns, excluding held-out texts."""

    LOOKED_UP = (
        "n_tokens long, n_known long, log_counts double, rare_words array<binary>"
    )

    def __init__(
        self,
        workspace: Workspace,
        texts: DataFrame,
        frequent_bytes: int = FREQUENT_BYTES,
    ):
        def count_words(block: TextBlock, held_out: pa.Array) -> list:
            vocab, word_ids, bounds = dictionary_encode_words(block)
            train_ids = word_ids[
                np.repeat(~held_out.to_numpy(zero_copy_only=False), np.diff(bounds))
            ]
            return [
                vocab,
                *(
                    np.bincount(ids, minlength=len(vocab))
                    for ids in (train_ids, word_ids)
                ),
            ]

        partials = flat_map_blocks(
            texts, count_words, "word binary, n long, seen long", WORD_BLOCK_BYTES
        )
        self._table = workspace.keep(
            partials.groupBy("word").agg(
                F.sum("n").alias("n"), F.sum("seen").alias("seen")
            )
        )

        bucket = F.floor(4 * F.log2("seen")).alias("level")
        aggregates = [
            F.sum(F.length("word") + _ENTRY_OVERHEAD_BYTES),
            F.sum("n"),
            F.count_if(F.col("n") > 0),
        ]
        histogram = (
            self._table.groupBy(bucket)
            .agg(*aggregates)
            .toArrow()
            .sort_by([("level", "descending")])
        )
        buckets, sizes, token_counts, distinct_counts = (
            column.to_numpy() for column in histogram.columns
        )
        frequent = self._table.where(
            bucket.isin(buckets[np.cumsum(sizes) <= frequent_bytes].tolist())
        ).toArrow()
        end_count = texts.where(~F.col("held_out")).count()
        self.frequent = FrequentWords(
            frequent["word"].combine_chunks(), frequent["n"].to_numpy(), end_count
        )
        self.tokens = int(token_counts.sum()) + end_count
        self.distinct = int(distinct_counts.sum()) + (end_count > 0)

    def rare_totals(self, lookup_results: DataFrame, key: str) -> DataFrame:
        """Join `rare_words` to the word counts and aggregate `rare_n_known` and `rare_log_counts` per key."""
        words = lookup_results.select(key, F.explode("rare_words").alias("word"))
        joined = words.join(
            self._table.where("n > 0").select("word", "n"), "word", "left"
        )
        log_count = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
        return joined.groupBy(key).agg(
            F.count("n").alias("rare_n_known"),
            F.sum(log_count).alias("rare_log_counts"),
        )

    def score(self) -> Column:
        """Return a text's log10 probability from its total `log_counts`. Unknown words share one vocabulary entry."""
        return F.col("log_counts") - F.col("n_tokens") * float(
            np.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        )
