"""Report queries that run each corpus operator with its production settings on a directory of tables."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.decontamination import find_contamination
from gridframe.llm.line_dedup import dedup_lines
from gridframe.llm.lm_scoring import score_documents
from gridframe.llm.near_dedup import near_duplicate_groups
from gridframe.llm.neighbours import nearest_neighbours
from gridframe.llm.piece_model import PieceModel
from gridframe.llm.pieces import round_trip
from gridframe.llm.quality_classifier import fit_quality_model, score_quality
from gridframe.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    filter_labelled_good,
)
from gridframe.llm.sharding import write_shards
from gridframe.llm.substring_dedup import dedup_substrings
from gridframe.llm.subwords import SubwordTokenizer
from gridframe.llm.warc import read_archive, write_archive
from gridframe.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
SUBWORD_RANKS = "byte_bpe_multi_50k.tiktoken"
# The data loader shuffles at the shard level, so it needs many small shards.
SHARD_BYTES = 2**21
# WARC records require a capture timestamp, but the pages table does not have one.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the Parquet tables: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model from `path`, defaulting to `PIECE_MODEL` under `$TOKENIZER_DIR`."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def subwords(path: str | None = None) -> SubwordTokenizer:
    """Load a subword tokenizer from `path`, defaulting to `SUBWORD_RANKS` under `$TOKENIZER_DIR`."""
    return SubwordTokenizer(
        path or os.path.join(os.environ["TOKENIZER_DIR"], SUBWORD_RANKS)
    )


def held_out(n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the holdout fold, one of `n_folds`. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        read(spark, data_dir, "documents"), load_piece_model(model_path)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams, plus a count and digest of the matched items."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to the documents labelled good, and filter result."""
    docs_df = read(spark, data_dir, "documents")
    results_df = apply_quality_rules(
        docs_df, filter_labelled_good(docs_df, read(spark, data_dir, "labels"))
    )
    return results_df.select("doc_id", *STATISTICS, "base_failed", "kept", "log_ratio")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the ids from training."""
    docs_df = read(spark, data_dir, "documents")
    model = fit_quality_model(
        docs_df, read(spark, data_dir, "labels").where(~held_out(3))
    )
    return score_quality(docs_df, model).select(
        "doc_id", held_out(3).alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Write the pages as WARC files, by default to a new scratch directory, and read back the record metadata."""
    output_dir = output_dir or new_scratch_path(spark, "warc")
    write_archive(read(spark, data_dir, "pages"), output_dir, captured_at)
    records_df = read_archive(spark, output_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def sharded_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents as shards, by default to a new scratch directory, and return their shard assignments."""
    assignments_df = write_shards(
        read(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark, "shards"),
        max_bytes,
    )
    return assignments_df.select("doc_id", "shard", "depth", "n_bytes")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest id in each document's near-duplicate cluster, at 85% similarity of three-word shingle sets."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), width=3, threshold=0.85
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that duplicate earlier text, returning each document's cleaned text and removed spans."""
    deduped_df = dedup_substrings(read(spark, data_dir, "documents"))
    has_duplicate = (F.col("n_removed") > 0).alias("has_duplicate")
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", has_duplicate, "removed_spans", "text"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under attention and unigram models, holding out a fifth of the ids."""
    return score_documents(
        read(spark, data_dir, "documents"), held_out(5), subwords(ranks_path)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, returning each document's cleaned text and removed spans."""
    deduped_df = dedup_lines(read(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        F.size("removed_spans").cast("long").alias("n_removed"),
        "removed_spans",
        "text",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find approximate top `k` neighbours by inner product for each vector whose id is a multiple of `query_stride`."""
    vectors_df = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.where(F.col("vec_id") % query_stride == 0), k
    )
