"""Small synthetic corpora and test helpers."""

import random
from contextlib import contextmanager
from math import inf, nan

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ñé öl".split()

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "rank variant node digest sketch start end bucket label component_id kept score n_words item_ids hit_spans "
    "token_ids shard removed_spans features hash decoded runs leaf query_id"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def append_word_marks(text: str, *indices: int, mark: str = "q") -> str:
    """Append `mark` to the words at the given indices."""
    return " ".join(
        word + mark * (i in indices) for i, word in enumerate(text.split(" "))
    )


def replace_words(text: str, *indices: int) -> str:
    """Replace the words at the given indices with other synthetic words."""
    words = text.split(" ")
    return " ".join(
        generate_text(len(text) * 1_000 + i, 1) if i in indices else word
        for i, word in enumerate(words)
    )


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs, or from texts with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (idx, row) for idx, row in enumerate(rows)
    ]
    return make_dataframe(spark, "doc_id long, text string", pairs).repartition(
        partitions
    )


def embeddings(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from `(vec_id, embedding)` pairs, or from vectors with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (idx, row) for idx, row in enumerate(rows)
    ]
    return make_dataframe(
        spark, "vec_id long, embedding array<double>", pairs
    ).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add the `CLASHING_COLUMNS`, all set to 'mine', and two edge cases: a dotted column name and a map column."""
    extra_cols = {name: F.lit("mine") for name in [*CLASHING_COLUMNS, "a.b"]}
    return df.withColumns(extra_cols | {"tags": F.create_map(F.lit("k"), F.lit(1))})


EDGE_CASE_ROWS = [
    (100, None),
    (101, ""),
    (102, " \t\n\r\x0b\x0c "),
    (103, "one"),
    (None, "a text without an id"),
    (None, None),
    (104, "the same row twice"),
    (104, "the same row twice"),
    (105, "one id"),
    (105, "for two texts"),
    (-7, "ÄÖÜ İ ß \x00   ▁ 漢字 🙂\r\nsecond line\n\n\nthird"),
    (106, "x" * 70_000),
    (107, generate_text(107, 120_000)),
]

# None of these is a valid three-dimensional vector.
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, nan, 2.0],
    [inf, 1.0, 2.0],
    [1.0, 2.0, -inf],
    [1.0, 2.0],
]


def brute_force_components(items: list, has_edge) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        connected_labels = {labels[j] for j in range(i) if has_edge(items[j], item)} | {
            i
        }
        labels = [
            min(connected_labels) if label in connected_labels else label
            for label in labels
        ]
    return labels


def shingle_set(text: str | None, width: int) -> set:
    """Return the distinct shingles of `width` words. A shorter, non-blank text yields a single shingle."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_at_least(percent: int):
    """Return a predicate for two sets having a Jaccard similarity of at least `percent`%. Empty sets never match."""
    return lambda left, right: bool(left) and 100 * len(left & right) >= percent * len(
        left | right
    )


@contextmanager
def rows_through_python(spark):
    """Yield a list that is filled on exit with the input and output row counts of each `mapInArrow` in the block."""
    df_class = type(spark.range(0))
    counters = []
    row_counts = []
    original = df_class.mapInArrow

    def map_with_counts(df, func, schema):
        rows_in, rows_out = pair = [spark.sparkContext.accumulator(0) for _ in range(2)]
        counters.extend(pair)

        def count_rows(batches, counter):
            return (counter.add(len(batch)) or batch for batch in batches)

        return original(
            df,
            lambda batches: count_rows(func(count_rows(batches, rows_in)), rows_out),
            schema,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "mapInArrow", map_with_counts)
        yield row_counts
    row_counts.extend(counter.value for counter in counters)
