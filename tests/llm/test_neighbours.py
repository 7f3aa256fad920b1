"""Tests that tree search meets its target recall and matches brute force when it visits every leaf."""

import numpy as np
import pytest

from gridframe.llm.kmeans_tree import KMeansTree
from gridframe.llm.neighbours import TreeIndex, nearest_neighbours
from gridframe.llm.queries import nearest_embeddings
from tests.llm.corpora import INVALID_VECTORS, embeddings, with_clashing_columns
from tests.support import assert_rows_equal, read_table, setting, collect_tuples


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 16))[rng.integers(60, size=count)]
    return (centres + 0.3 * rng.standard_normal((count, 16))) * rng.uniform(
        0.5, 2, (count, 1)
    )


def test_tree_partitions_points_and_visits_every_leaf_once():
    points = make_clustered_vectors(3_000)
    tree = KMeansTree.fit(points, branching=4, leaf_size=20)
    leaves, sizes = np.unique(tree.leaves_of(points), return_counts=True)
    assert sizes.max() <= 20 and max(map(len, tree.children)) == 4
    assert sorted(tree.best_first(points[0])) == leaves.tolist()


def test_report_meets_target_recall_on_embeddings_table(spark, tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table(tables, "embeddings")
        if row["embedding"]
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        compute_recall(collect_tuples(nearest_embeddings(spark, tables)), expected)
        >= 0.95
    )


def test_calibration_generalises_to_other_queries_and_skips_most_leaves(spark):
    points = make_clustered_vectors(6_000).tolist()
    vectors = embeddings(spark, points)
    index = TreeIndex.build(
        vectors, branching=8, leaf_size=16, sample_bytes=2_000 * 16 * 8
    )
    queries = index.admit(vectors.where("vec_id % 5 = 0"))
    low_recall, high_recall = (
        index.calibrate(queries, 10, recall, probes=200) for recall in (0.5, 0.95)
    )
    assert index.sizes.sum() == 6_000 and high_recall.probes == 200
    assert low_recall.visits < high_recall.visits < np.count_nonzero(index.sizes) / 5
    expected = brute_force_neighbours(dict(enumerate(points)), range(0, 6_000, 5), 10)
    assert (
        compute_recall(
            collect_tuples(index.search(queries, 10, high_recall.visits)), expected
        )
        >= 0.94
    )


def test_exhaustive_search_is_exact_with_ties_and_duplicates_across_shards(spark):
    points = (
        np.random.default_rng(4).integers(1, 4, (900, 6)) / 10 * [1, -1, 1, -1, 1, 1]
    )
    points[::3] = [0.3, -0.3, 0.3, -0.3, 0.3, 0.3]
    vectors = embeddings(spark, points.tolist())
    index = TreeIndex.build(vectors, branching=3, leaf_size=10)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"):
        actual = index.search(
            index.admit(vectors.where("vec_id < 60")),
            7,
            len(index.sizes),
            shard_bytes=60 * 6 * 8,
        )
        assert_rows_equal(
            actual,
            brute_force_neighbours(dict(enumerate(points.tolist())), range(60), 7),
            tolerance=0,
        )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        -20: [1.0, 0.0, 0.0],
        31: [-1.0, 2.0, 0.0],
        32: [1e30, 0.0, 1e-30],
        33: [1.0, 0.0, 0.0],
    }
    edge_cases = [
        *INVALID_VECTORS,
        [0.0, -0.0, 0.0],
        (None, [9.0, 9.0, 9.0]),
        (33, valid_vectors[33]),
        (31, [-2.0, 0.0, 0.0]),
    ]
    vectors = with_clashing_columns(
        embeddings(spark, [*edge_cases, *valid_vectors.items()])
    )
    assert_rows_equal(
        nearest_neighbours(vectors, vectors),
        brute_force_neighbours(valid_vectors, valid_vectors, 20),
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [[1.0]]), ([[1.0], [2.0]], []), ([[1.0]], [[1.0]])]
)
def test_returns_no_rows_without_candidates_or_queries(spark, rows, asked):
    actual = nearest_neighbours(embeddings(spark, rows), embeddings(spark, asked))
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_rows_equal(actual, [])
