"""Tests that benchmark passages are detected regardless of ASCII case and punctuation, with no false positives."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest

from gridframe.llm.decontamination import (
    NgramIndex,
    decontaminate,
    find_contamination,
    benchmark_ngrams,
)
from gridframe.llm.queries import benchmark_contamination, read
from gridframe.llm.text import ALPHANUMERIC, TextBlock
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    read_table,
    run_duckdb_query,
    collect_tuples,
)

NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven"
BENCHMARK_ITEMS = [
    (2, NUMBER_WORDS_TEXT),
    (10, "Two, three; four five six seven eight nine ten ELEVEN"),
    (3, "Tiny itém"),
    (4, "?!"),
]
TEXTS = [
    "Intro. ONE-two  three\nfour five six seven eight nine ten! Outro",
    f"{NUMBER_WORDS_TEXT} and a tiny itém",
    "one two three four five six seven eight nine",
    "ten tiny itÉm tiny",
    "itém",
]


def items(spark, rows=BENCHMARK_ITEMS):
    return make_dataframe(spark, "item_id long, text string", rows)


def test_matches_full_ngrams_and_reports_item_ids(spark):
    result_df = find_contamination(
        documents(spark, TEXTS, partitions=1).orderBy("doc_id"), items(spark)
    )
    expected = [
        (0, 12, 10, ["2"]),
        (1, 15, 13, ["10", "2", "3"]),
        (2, 9, 0, []),
        (3, 4, 0, []),
        (4, 1, 0, []),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(spark, [*TEXTS, None])
    cleaned_df = decontaminate(docs, items(spark), remove="spans").select(
        "doc_id", "text"
    )
    assert_rows_equal(
        cleaned_df,
        [(0, "Intro. ! Outro"), (1, "and a"), *list(enumerate(TEXTS))[2:], (5, None)],
    )
    assert_rows_equal(
        decontaminate(docs, items(spark)).select("doc_id"), [(2,), (3,), (4,), (5,)]
    )
    with pytest.raises(ValueError, match="remove"):
        decontaminate(docs, items(spark), remove="lines")


def test_benchmark_over_broadcast_limit_gives_same_results(spark):
    docs = documents(spark, TEXTS)
    assert_rows_equal(
        find_contamination(docs, items(spark), index_bytes=90),
        collect_tuples(find_contamination(docs, items(spark))),
    )


def test_hash_collision_is_not_a_match(spark):
    ngrams = benchmark_ngrams(items(spark, [(1, "real words")]), 10).toArrow()
    colliding_ngrams = ngrams.set_column(2, "phrase", pa.array([b"other words"]))
    words = TextBlock([b"real words"]).tokens(ALPHANUMERIC)
    assert [
        len(list(NgramIndex(table).occurrences(words)))
        for table in (ngrams, colliding_ngrams)
    ] == [1, 0]


def test_handles_edge_case_items_and_match_at_end_of_long_text(spark):
    suffix = " ".join(generate_text(107, 120_000).split()[-12:])
    items_df = items(
        spark,
        [
            (None, "without an id"),
            (1, None),
            (2, "row twice"),
            (2, "the same"),
            (3, suffix),
        ],
    )
    result_df = find_contamination(documents(spark, EDGE_CASE_ROWS), items_df).where(
        "n_hit > 0"
    )
    expected = [(None, 3, []), (104, 4, ["2"]), (104, 4, ["2"]), (107, 12, ["3"])]
    assert_rows_equal(result_df.select("doc_id", "n_hit", "item_ids"), expected)


def test_empty_benchmark_keeps_all_documents(spark):
    assert decontaminate(documents(spark, TEXTS), items(spark, [])).count() == len(
        TEXTS
    )


def test_report_matches_duckdb_query(spark, tables):
    columns, rows = run_duckdb_query(tables, "benchmark_contamination")
    report = benchmark_contamination(spark, tables)
    assert report.columns == columns and any(row[-1] for row in rows)
    assert_rows_equal(report, rows)


def test_contamination_matches_brute_force_ngram_scan(spark, tables):
    def tokenize(row: dict) -> tuple[bytes, ...]:
        return tuple(
            re.findall(rb"[0-9a-z\x80-\xff]+", (row["text"] or "").encode().lower())
        )

    items_by_ngram, expected = defaultdict(set), []
    for item in read_table(tables, "benchmark"):
        words = tokenize(item)
        for i in range(max(len(words) - 9, bool(words))):
            items_by_ngram[words[i : i + 10]].add(str(item["item_id"]))
    for doc in read_table(tables, "documents"):
        words, hit_indices, item_ids = tokenize(doc), set(), set()
        for width in set(map(len, items_by_ngram)):
            for i in (
                i
                for i in range(len(words) - width + 1)
                if words[i : i + width] in items_by_ngram
            ):
                hit_indices.update(range(i, i + width))
                item_ids |= items_by_ngram[words[i : i + width]]
        expected.append((doc["doc_id"], len(words), len(hit_indices), sorted(item_ids)))
    result_df = find_contamination(
        read(spark, tables, "documents"), read(spark, tables, "benchmark")
    )
    assert any(row[2] for row in expected)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
