"""Tests for connected components and for duplicate matching in oversized or heterogeneous buckets."""

import random

import numpy as np
import pytest

from gridframe.llm import buckets
from gridframe.llm.components import connected_components
from gridframe.llm.matching import UNITS_SCHEMA, Matcher, find_duplicate_units
from gridframe.llm.workspace import Workspace
from tests.llm.corpora import brute_force_components
from tests.support import assert_rows_equal, make_dataframe, setting


def test_components_of_path_star_and_random_edges_match_brute_force_across_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(150, 299)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    edge_set = {frozenset(edge) for edge in edges}
    roots = brute_force_components(
        list(range(501)), lambda a, b: frozenset((a, b)) in edge_set
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        components = connected_components(
            make_dataframe(spark, "a long, b long", edges * 2).repartition(4),
            links_per_task=120,
        )
    assert_rows_equal(
        components, [(node, root) for node, root in enumerate(roots) if root != node]
    )


def test_empty_edge_list_returns_no_components(spark):
    assert_rows_equal(
        connected_components(make_dataframe(spark, "a long, b long", [])), []
    )


@pytest.mark.parametrize("block_bytes", [2**20, 2**13])
def test_finds_all_duplicates_when_pivot_matches_few_bucket_members(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(buckets, "ENTRIES_PER_TASK", block_bytes // 64)
    monkeypatch.setattr(buckets, "CROWD", 4)

    class NumericDistanceMatcher(Matcher):
        """Match numbers that differ by at most 3, bucketing by parity in one band and by hundreds in the other."""

        bands, band_bytes = 2, 1
        prepare = int

        def plausible(self, sketches, left, right):
            return np.arange(len(left))

        def similar(self, left, right):
            return abs(left - right) <= 3

    numbers = random.Random(2).choices(range(100, 700), k=300)
    source_rows = [(str(number), rank, 0) for rank, number in enumerate(numbers)]
    units = [
        (rank, 0, 0, 3, text.encode(), bytes([int(text) % 2, int(text) // 100]))
        for text, rank, _ in source_rows
    ]
    roots = brute_force_components(
        numbers,
        lambda a, b: abs(a - b) <= 3 and (a % 2 == b % 2 or a // 100 == b // 100),
    )
    with Workspace(spark) as workspace, setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"
    ):
        sources = make_dataframe(
            spark, "text string, rank long, variant long", source_rows
        )
        duplicates = find_duplicate_units(
            workspace,
            make_dataframe(spark, UNITS_SCHEMA, units),
            sources,
            NumericDistanceMatcher(),
            block_bytes,
        )
        assert_rows_equal(
            duplicates.select("rank", "first_rank"),
            [pair for pair in enumerate(roots) if pair[0] != pair[1]],
        )


def test_bucket_members_are_kept_unless_outlines_rule_out_all_candidates(
    spark, monkeypatch
):
    def find_equal_pairs(outlines, left, right):
        return np.flatnonzero(outlines[left, 0] == outlines[right, 0])

    monkeypatch.setattr(buckets, "CROWD", 4)
    outlines = {
        b"a": [b"x", b"y", b"x"],
        b"b": [b"x", b"y"],
        b"c": [b"x", None],
        b"d": [None],
        b"\xff": [None] * 2,
    }
    outlines[b"e"] = [bytes([number]) for number in range(6)]
    nodes = [
        (node, *fields)
        for node, fields in enumerate(
            (key, outline) for key, bucket in outlines.items() for outline in bucket
        )
    ]
    with Workspace(spark) as workspace:
        nodes_df = make_dataframe(
            spark, "node long, sketch binary, outline binary", nodes
        ).coalesce(1)
        members = buckets.find_shared_buckets(
            workspace, nodes_df, 1, 1, find_equal_pairs
        ).select("node", "size")
        assert_rows_equal(
            members,
            [(0, 2), (2, 2), (5, 2), (6, 2), *((node, 6) for node in range(10, 16))],
        )
