"""Tests for the corpus pipeline and for each operator's handling of empty input and column name collisions."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridframe.llm.decontamination import decontaminate
from gridframe.llm.line_dedup import dedup_lines
from gridframe.llm.lm_scoring import score_documents
from gridframe.llm.near_dedup import near_duplicate_groups
from gridframe.llm.periodic_runs import collapse_runs
from gridframe.llm.pieces import decode, encode
from gridframe.llm.quality_classifier import fit_quality_model, score_quality
from gridframe.llm.quality_rules import apply_quality_rules
from gridframe.llm.queries import held_out, load_piece_model, read, subwords
from gridframe.llm.sharding import write_shards
from gridframe.llm.substring_dedup import dedup_substrings
from gridframe.session import new_scratch_path
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    append_word_marks,
    generate_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import make_arrow_table, assert_rows_equal, records

LEAK = generate_text(500, 12)
FOOTER = "Subscribe to our invented newsletter today"
CLEAN_TEXTS = [
    f"{generate_text(seed, 60)}\n{generate_text(100 + seed, 40)}" for seed in range(30)
]
TEXTS = [
    *CLEAN_TEXTS,
    # Synthetic low-quality documents: ordinary words with symbols appended.
    *(
        f"{generate_text(seed, 60)}\n{generate_text(100 + seed, 40)}".replace(
            " ", "$$$ "
        )
        for seed in range(30, 45)
    ),
    CLEAN_TEXTS[0],
    append_word_marks(CLEAN_TEXTS[1], 50).replace("\n", " "),
    f"{generate_text(47, 50)} {LEAK}\n{generate_text(147, 40)}",
    f"{generate_text(48, 90)}\n{FOOTER}",
    f"{FOOTER}!\n{generate_text(49, 90)}",
]

OPERATORS = {
    "pieces": lambda docs, load_table: decode(
        encode(docs, load_piece_model()), load_piece_model()
    ),
    "decontamination": lambda docs, load_table: decontaminate(
        docs, load_table("benchmark"), remove="spans"
    ),
    "rules": lambda docs, load_table: apply_quality_rules(docs, docs),
    "classifier": lambda docs, load_table: score_quality(
        docs, fit_quality_model(docs, load_table("labels"))
    ),
    "sharding": lambda docs, load_table: write_shards(
        docs, new_scratch_path(docs.sparkSession, "shards"), 30
    ),
    "lines": lambda docs, load_table: dedup_lines(docs),
    "passages": lambda docs, load_table: dedup_substrings(docs, min_words=3),
    "groups": lambda docs, load_table: near_duplicate_groups(docs),
    "runs": lambda docs, load_table: collapse_runs(docs),
    "scores": lambda docs, load_table: score_documents(docs, held_out(5), subwords()),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            "doc_id long, text string, n_chars long",
            [(*row, len(row[1])) for row in enumerate(TEXTS)],
        ),
        "labels": (
            "doc_id long, quality int",
            [(doc_id, int(doc_id < 30)) for doc_id in range(5, 42)],
        ),
        "benchmark": ("item_id long, text string", [(1, LEAK)]),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, folder, model):
    rows = records(corpus_pipeline.run(spark, folder).orderBy("doc_id"))
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        *enumerate(CLEAN_TEXTS),
        (48, TEXTS[48]),
        (49, generate_text(49, 90)),
    ]
    for row in rows:
        assert (
            row["token_ids"] == model.encode(row["text"]).tolist() and row["lossless"]
        )
        assert (row["n_chars"], row["n_tokens"]) == (
            len(row["text"]),
            len(row["token_ids"]),
        )


def test_near_duplicates_with_replaced_words_are_fully_removed(spark, folder, tmp_path):
    positions_by_doc = [
        range(4 + doc_id % 6, 56, 18 if doc_id % 2 else 14)
        for doc_id in range(len(CLEAN_TEXTS))
    ]
    texts = [
        *TEXTS[:45],
        *(
            replace_words(text, *positions)
            for text, positions in zip(CLEAN_TEXTS, positions_by_doc)
        ),
    ]
    shutil.copytree(folder, tmp_path, dirs_exist_ok=True)
    pq.write_table(
        make_arrow_table("doc_id long, text string", list(enumerate(texts))),
        tmp_path / "documents.parquet",
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text"),
        list(enumerate(CLEAN_TEXTS)),
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_passes_through_edge_case_rows_clashing_columns_and_empty_input(
    spark, folder, side_by_side, name
):
    def check_stage(name: str) -> None:
        stage = dict(corpus_pipeline.STAGES)[name]
        docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
        result = stage(spark, docs, folder)
        empty_result = stage(spark, docs.where(F.col("doc_id") == 0), folder)
        is_last = stage is corpus_pipeline.STAGES[-1][1]
        assert (
            records(empty_result) == []
            and empty_result.dtypes == result.dtypes
            and (is_last or result.dtypes == docs.dtypes)
        )
        rows = records(result)
        assert {(row["doc_id"], row["text"]) for row in rows} == set(EDGE_CASE_ROWS)
        assert all(
            row[column] == "mine"
            for row in rows
            for column in CLASHING_COLUMNS
            if not is_last or column != "token_ids"
        )

    side_by_side(check_stage, name)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_clashing_columns_and_empty_input(
    spark, folder, side_by_side, name
):
    def check_operator(name: str) -> None:
        operator = OPERATORS[name]
        docs = documents(spark, [*EDGE_CASE_ROWS[:-2], (200, "the same row twice")])
        load_table = partial(read, spark, folder)
        baseline = operator(docs, load_table)
        empty_result = operator(documents(spark, []), load_table)
        assert records(empty_result) == [] and empty_result.dtypes == baseline.dtypes
        result = operator(
            with_clashing_columns(docs),
            lambda table_name: with_clashing_columns(load_table(table_name)),
        )
        assert len(set(result.columns)) == len(result.columns)
        rows = records(result)
        assert sorted(
            str({column: row[column] for column in baseline.columns}) for row in rows
        ) == sorted(map(str, records(baseline)))
        assert all(
            row[column] == "mine"
            for row in rows
            for column in row.keys() - {*baseline.columns, "tags"}
        )

    side_by_side(check_operator, name)
