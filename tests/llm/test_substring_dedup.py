"""Tests for paragraph and passage deduplication against a brute-force reference."""

import random
from itertools import combinations, permutations

from gridframe.llm.queries import deduplicated_passages
from gridframe.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    append_word_marks,
    brute_force_components,
    jaccard_at_least,
    generate_text,
    rows_through_python,
    shingle_set,
)
from tests.support import assert_rows_equal, read_table, records


def words_in_repeated_runs(texts: list[str], min_words: int) -> list[set[int]]:
    seen, removed = set(), []
    for text in texts:
        words = text.encode().lower().split()
        removed.append(set())
        for start in range(len(words) - min_words + 1):
            if (ngram_hash := hash(tuple(words[start : start + min_words]))) in seen:
                removed[-1].update(range(start, start + min_words))
            seen.add(ngram_hash)
    return removed


def joined_paragraphs(text: str, min_words: int) -> set[range]:
    word_counts = [len(line.split()) for line in text.split("\n")]
    spans = set()
    for first, stop in combinations(range(len(word_counts) + 1), 2):
        window = word_counts[first:stop]
        if (
            max(window) < min_words <= sum(window)
            and min(sum(window[1:]), sum(window[:-1])) < min_words
        ):
            spans.add(range(sum(word_counts[:first]), sum(word_counts[:stop])))
        adjacent_counts = (
            word_counts[max(first - 1, 0) : first] + word_counts[stop : stop + 1]
        )
        if 0 < sum(window) < min_words <= min(adjacent_counts, default=0):
            start = min(sum(word_counts[:first]), sum(word_counts) - min_words)
            spans.add(range(start, start + min_words))
    return spans


def remaining_words(texts: list[str], min_words: int) -> list[list[str]]:
    removed = words_in_repeated_runs(texts, min_words)
    paragraphs = []
    for doc_id, text in enumerate(texts):
        offset = 0
        for line in text.split("\n"):
            if (word_count := len(line.split())) >= min_words:
                paragraphs.append(
                    (doc_id, range(offset, offset + word_count), shingle_set(line, 5))
                )
            offset += word_count
    for i, representative in enumerate(
        brute_force_components(
            [shingles for *_, shingles in paragraphs], jaccard_at_least(80)
        )
    ):
        if representative != i:
            removed[paragraphs[i][0]].update(paragraphs[i][1])
    for doc_id, text in enumerate(texts):
        for span in joined_paragraphs(text, min_words):
            paragraphs.append(
                (
                    doc_id,
                    span,
                    shingle_set(" ".join(text.split()[span.start : span.stop]), 5),
                )
            )
    for (source_id, source_span, source_shingles), (
        doc_id,
        span,
        span_shingles,
    ) in permutations(paragraphs, 2):
        if (source_id, source_span.stop) <= (doc_id, span.start) and jaccard_at_least(
            80
        )(source_shingles, span_shingles):
            removed[doc_id].update(span)
    return [
        [word for i, word in enumerate(text.split()) if i not in removed_positions]
        for text, removed_positions in zip(texts, removed)
    ]


def test_removes_near_duplicate_paragraphs_and_embedded_passages(spark):
    paragraph = generate_text(1, 90)
    passage = generate_text(2, 50)
    short = generate_text(3, 49)
    texts = [
        f"{paragraph}\nbefore {passage} after\n{short}",
        f"title\n{append_word_marks(paragraph, 45)}\nending",
        f"{generate_text(4, 30)} {passage.replace(' ', chr(10), 3).replace('b', 'B')} {generate_text(5, 30)}",
        f"{generate_text(6, 10)} {short} {generate_text(7, 10)}",
        paragraph,
        f"only {short} here",
    ]
    expected = [
        (0, texts[0], 0),
        (1, "title\nending", 90),
        (2, f"{generate_text(4, 30)} {generate_text(5, 30)}", 50),
        (3, texts[3], 0),
    ]
    deduped_df = dedup_substrings(documents(spark, texts))
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_removed"),
        [*expected, (4, "", 90), (5, "", 51)],
    )
    (span,) = records(deduped_df.where("doc_id = 1"))[0]["removed_spans"]
    assert texts[1].encode()[span["start"] : span["end"]].decode() == append_word_marks(
        paragraph, 45
    )


def test_removes_near_duplicates_spanning_short_paragraphs_without_self_matches(spark):
    def insert_line_breaks(text: str, *positions: int) -> str:
        return "".join(
            ("\n" if i in positions else " ") + word
            for i, word in enumerate(text.split())
        )[1:]

    original = insert_line_breaks(generate_text(1, 96), 25, 73, 75)
    one_word_per_line = generate_text(2, 120).replace(" ", "\n")
    texts = [
        original,
        insert_line_breaks(append_word_marks(generate_text(1, 96), 48), 25, 73, 75),
        one_word_per_line,
        generate_text(3, 70),
        insert_line_breaks(append_word_marks(generate_text(3, 70), 35), 30),
        insert_line_breaks(
            f"{generate_text(4, 60)} {append_word_marks(generate_text(4, 60), 30)}",
            30,
            60,
            90,
        ),
    ]
    expected = [
        original,
        "",
        one_word_per_line,
        texts[3],
        "",
        insert_line_breaks(generate_text(4, 60), 30),
    ]
    assert_rows_equal(
        dedup_substrings(documents(spark, texts)).select("doc_id", "text"),
        list(enumerate(expected)),
    )


def test_short_paragraph_between_long_ones_is_sketched_with_adjacent_words(spark):
    short = generate_text(1, 45)
    long = generate_text(2, 70)
    texts = [
        f"{generate_text(3, 60)}\n{short}\n{long}",
        f"{generate_text(4, 60)}\n{append_word_marks(short, 43)}\n{long}",
    ]
    deduped_df = dedup_substrings(documents(spark, texts), miss=1e-6)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(0, texts[0]), (1, generate_text(4, 60))]
    )


def test_dedup_of_overlapping_excerpts_matches_brute_force(spark):
    rng = random.Random(5)
    source_words = generate_text(6, 1_500).split()

    def generate_segment(seed: int) -> str:
        start = rng.randrange(1_450)
        excerpt = " ".join(source_words[start : start + rng.randint(8, 45)])
        return rng.choice(
            [
                excerpt,
                generate_text(seed, 25),
                append_word_marks(generate_text(seed % 7, 60), rng.randrange(60)),
            ]
        )

    texts = [
        "".join(generate_segment(10 * i + j) + rng.choice(" \n") for j in range(4))
        for i in range(1, 90)
    ]
    texts += [
        "ha " * 22,
        "one two three " * 12,
        f"{generate_text(9_000, 21)} x {generate_text(9_000, 21)}",
    ]
    deduped_rows = records(
        dedup_substrings(documents(spark, texts), min_words=21, miss=1e-6).orderBy(
            "doc_id"
        )
    )
    assert [row["text"].split() for row in deduped_rows] == remaining_words(texts, 21)


def test_large_near_duplicate_cluster_has_full_recall_and_linear_row_count(spark):
    rng = random.Random(3)
    base_text = f"{generate_text(1, 40)} \n{generate_text(2, 40)}"
    texts = [
        append_word_marks(
            base_text, rng.randrange(30, 50), rng.randrange(80), mark=f"q{doc_id}"
        )
        for doc_id in range(2_500)
    ]
    with rows_through_python(spark) as row_counts:
        deduped_rows = records(
            dedup_substrings(documents(spark, texts), miss=1e-6).orderBy("doc_id")
        )
    shingle_sets = [shingle_set(text, 5) for text in texts]
    is_similar = jaccard_at_least(80)
    expected = [
        any(is_similar(shingles, earlier) for earlier in shingle_sets[:doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert [row["text"] == "" for row in deduped_rows] == expected
    assert sum(
        is_similar(shingles, shingle_sets[0]) for shingles in shingle_sets
    ) < sum(expected) / 4 and max(row_counts) < 100 * len(texts)


def test_preserves_edge_case_rows_and_removes_copied_passage(spark):
    suffix = " ".join(generate_text(107, 120_000).split()[-50:])
    deduped_df = dedup_substrings(
        documents(spark, [*EDGE_CASE_ROWS, (None, f"kept {suffix}")])
    ).select("doc_id", "text")
    assert_rows_equal(deduped_df, [*EDGE_CASE_ROWS, (None, "kept")])


def test_report_removes_all_exact_repeats_and_flags_few_other_documents(spark, tables):
    texts = [
        row["text"] or ""
        for row in sorted(
            read_table(tables, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    repeated_word_counts = list(map(len, words_in_repeated_runs(texts, 50)))
    report = records(deduplicated_passages(spark, tables).orderBy("doc_id"))
    assert all(
        row["n_removed"] >= min_removed
        for row, min_removed in zip(report, repeated_word_counts, strict=True)
    )
    assert all(
        len((row["text"] or "").encode().split()) == row["n_words"] - row["n_removed"]
        for row in report
    )
    assert (
        0
        < sum(row["has_duplicate"] for row in report)
        < 1.05 * sum(map(bool, repeated_word_counts))
    )
    assert sum(row["n_removed"] for row in report) > sum(repeated_word_counts)
