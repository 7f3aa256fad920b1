"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenisation.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels` and `benchmark`
tables. All stages except the last return the same columns as `docs`.

Every stage processes text without truncation, treats null text as empty, returns an empty DataFrame for empty input,
and preserves extra columns, even if their names collide with those its operator uses. Each stage documents how it
handles ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.decontamination import decontaminate
from gridframe.llm.line_dedup import dedup_lines
from gridframe.llm.near_dedup import drop_near_duplicates
from gridframe.llm.pieces import round_trip
from gridframe.llm.quality_classifier import fit_quality_model, score_quality
from gridframe.llm.queries import held_out, load_piece_model, read
from gridframe.llm.tasks import apply_preserving_columns, unique_column_name
from gridframe.llm.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    All documents are kept if there are no labels. A score of exactly 0.5 passes. Duplicate rows are kept or dropped
    together.
    """
    model = fit_quality_model(docs, read(spark, sf_dir, "labels").where(~held_out(3)))
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).where("predicted = 1")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, recompute `n_chars`, and drop documents that become blank as a result.

    Each line is kept in the document with the lowest id (nulls last). Rows with the same id and text are treated as
    one document and get the same result. Documents whose text was already null or blank are kept.
    """
    should_keep = (F.size("removed_spans") == 0) | F.col("text").rlike(r"\S")
    cleaned = apply_preserving_columns(
        docs, lambda df: dedup_lines(df).where(should_keep)
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (80% similarity on five-word shingles).

    The lowest id is kept (nulls last). Texts without words are not clustered. Rows with the same id and text are
    deduplicated even if the text is empty.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or contain a shorter item in full.

    Texts without words are kept, and an empty benchmark drops nothing. Duplicate rows are kept or dropped together.
    """
    return apply_preserving_columns(
        docs, lambda df: decontaminate(df, read(spark, sf_dir, "benchmark"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless` (whether the ids decode back to the text). Null text yields no ids.

    All rows are kept, including duplicates. Input columns with these three names are overwritten; others are unchanged.
    """
    temp_col = unique_column_name()
    token_stats = {
        "n_tokens": F.size("token_ids").cast("long"),
        "lossless": F.expr("decoded = coalesce(text, '')"),
    }
    tokenised = round_trip(
        docs.withColumnRenamed("decoded", temp_col), load_piece_model()
    ).withColumns(token_stats)
    return tokenised.drop("decoded").withColumnRenamed(temp_col, "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage writes Parquet to the shared directory for the next one to read."""
    docs = read(spark, sf_dir, "documents")
    previous_workspace = None
    for _, stage in STAGES:
        workspace = Workspace(spark)
        docs = workspace.keep(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs
