"""Document scoring with a causal self-attention model trained on the corpus itself.

Training uses local SGD with model averaging (McMahan et al., 2017). Distinct training texts are hash-partitioned into
shards of bounded size, which are split across a few rounds. In each round, every shard trains its own model replica
and the weight updates are averaged. Each training text is therefore used once, and the model does not depend on how
the input is partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.attention import AttentionModel
from gridframe.llm.subwords import SubwordTokenizer
from gridframe.llm.tasks import add_columns, flat_map_blocks, share, iter_text_blocks
from gridframe.llm.text import TextBlock
from gridframe.llm.word_counts import (
    FREQUENT_BYTES,
    WORD_BLOCK_BYTES,
    FrequentWords,
    WordCounts,
    dictionary_encode_words,
)
from gridframe.llm.workspace import Workspace, checkpoint_and_cleanup

# Weight updates are quantized to integer multiples of this step so that their sum is order-independent.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters, with one round per learning rate.

    Shards too small for `min_steps` full batches use a smaller batch size.
    """

    rates: tuple[float, ...] = (0.3, 0.2, 0.15, 0.1)
    shard_tokens: int = 2_000_000
    min_shards: int = 2
    min_steps: int = 256


@dataclass
class _TextEncoder:
    """Encodes texts as subword ids and word lookups. Frequent words are encoded once per worker, not per block."""

    subwords: SubwordTokenizer
    frequent: FrequentWords

    @cached_property
    def _frequent_ids(self) -> pa.Array:
        return self.subwords.encode(self.frequent.words)

    def read(self, block: TextBlock) -> list:
        distinct_words, word_indices, bounds = dictionary_encode_words(block)
        vocab_indices = self.frequent.places(distinct_words)
        encodings = pa.concat_arrays(
            [
                self._frequent_ids,
                self.subwords.encode(distinct_words.filter(vocab_indices < 0)),
            ]
        )
        encoded = encodings.take(
            np.where(
                vocab_indices < 0,
                len(self._frequent_ids) + np.cumsum(vocab_indices < 0) - 1,
                vocab_indices,
            )
        )
        ids = self.subwords.join(encoded.take(word_indices), bounds)
        return [
            ids,
            *self.frequent.look_up(vocab_indices, distinct_words, word_indices, bounds),
        ]


def _unpack_token_ids(
    packed_ids: list[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(packed_ids), dtype), np.array(
        [len(buffer) // dtype.itemsize for buffer in packed_ids]
    )


def _subword_counts(encoded: DataFrame, vocab_size: int, dtype: np.dtype) -> np.ndarray:
    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for (block,) in iter_text_blocks(batches):
            counts += np.bincount(
                _unpack_token_ids(block.texts, dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        encoded.mapInArrow(count_subwords, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), vocab_size)


def _train_round(
    model: AttentionModel,
    shards: DataFrame,
    dtype: np.dtype,
    learning_rate: float,
    min_steps: int,
) -> AttentionModel:
    model_bc = share(shards.sparkSession, model)

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, lengths = _unpack_token_ids(sorted(shard["ids"].to_pylist()), dtype)
        delta = (
            model_bc.value.trained_weights(ids, lengths, learning_rate, min_steps)
            - model_bc.value.weights
        ).ravel()
        nonzero = np.flatnonzero(delta)
        return pa.table(
            {
                "weight": nonzero,
                "change": np.rint(delta[nonzero] / _QUANTIZATION_STEP).astype(np.int64),
            }
        )

    deltas = shards.groupBy("shard").applyInArrow(
        train_shard, "weight long, change long"
    )
    mean_deltas = (
        deltas.groupBy("weight")
        .agg((F.sum("change") / F.count("*")).alias("change"))
        .toArrow()
    )
    model_bc.destroy()
    weights = model.weights.copy()
    weights.ravel()[mean_deltas["weight"].to_numpy()] += (
        mean_deltas["change"].to_numpy() * _QUANTIZATION_STEP
    )
    return replace(model, weights=weights)


def train_model(
    encoded: DataFrame,
    tokenizer: SubwordTokenizer,
    config: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train on a DataFrame of packed `ids`. Empty input yields a uniform distribution over subwords."""
    counts = _subword_counts(encoded, tokenizer.end_id + 1, tokenizer.dtype)
    num_rounds = len(config.rates)
    num_shards = max(
        config.min_shards, math.ceil(counts.sum() / num_rounds / config.shard_tokens)
    )
    model = AttentionModel.untrained(counts)
    global_shard = F.pmod(F.xxhash64("ids"), F.lit(num_rounds * num_shards)).cast("int")
    for round_index, learning_rate in enumerate(config.rates):
        round_rows = encoded.withColumn(
            "shard", global_shard - round_index * num_shards
        ).where(F.col("shard").between(0, num_shards - 1))
        shards = round_rows.distinct().repartition(num_shards, "shard")
        model = _train_round(
            model, shards, tokenizer.dtype, learning_rate, config.min_steps
        )
    return model


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer: SubwordTokenizer,
    config: TrainingConfig = TrainingConfig(),
    frequent_bytes: int = FREQUENT_BYTES,
) -> DataFrame:
    """Train on rows where `held_out` is false or null, then compute two log10 probabilities for every row.

    Each text is tokenized into ASCII-lowercased words followed by an end token; a null or empty text has only the end
    token. `score` is the attention model's log probability over `n_subwords` subwords. `base_score` comes from a word
    unigram model trained on `train_tokens` tokens, and covers `n_tokens` tokens, of which `n_known` were seen in
    training. The only other output columns are `doc_id` and `held_out`.
    """
    spark, dtype = docs.sparkSession, tokenizer.dtype
    texts = docs.select(
        "text",
        held_out.eqNullSafe(True).alias("held_out"),
        F.col("doc_id").cast("long"),
    )
    with Workspace(spark) as workspace:
        counts = WordCounts(workspace, texts.drop("doc_id"), frequent_bytes)
        encoder_bc = share(spark, _TextEncoder(tokenizer, counts.frequent))
        schema = f"held_out boolean, doc_id long, ids binary, {counts.LOOKED_UP}"
        encoded = flat_map_blocks(
            texts,
            lambda block, *columns: [*columns, *encoder_bc.value.read(block)],
            schema,
            WORD_BLOCK_BYTES,
        )
        rows = workspace.keep(
            encoded.withColumn("row", F.monotonically_increasing_id())
        )
        rare_totals = checkpoint_and_cleanup(counts.rare_totals(rows, "row"))
        model_bc = share(
            spark,
            train_model(
                rows.where(~F.col("held_out")).select("ids"), tokenizer, config
            ),
        )

        def score_block(block: TextBlock) -> list:
            ids, lengths = _unpack_token_ids(block.texts, dtype)
            return [model_bc.value.text_log10(ids, lengths), lengths]

        scored = add_columns(
            rows, score_block, "score double, n_subwords long", ["ids"]
        ).drop("ids", "rare_words")
        total_columns = {
            name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in ("n_known", "log_counts")
        }
        combined = scored.join(rare_totals, "row", "left").withColumns(total_columns)
        baseline_columns = [
            F.lit(counts.tokens).cast("long").alias("train_tokens"),
            counts.score().alias("base_score"),
        ]
        return checkpoint_and_cleanup(
            combined.select(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                *baseline_columns,
                "score",
                "n_subwords",
            )
        )
