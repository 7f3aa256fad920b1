"""Tests that chance SimHash block collisions are filtered in bulk, without exact pairwise comparison."""

import random

from pyspark.sql import functions as F

from gridframe.llm import matching
from gridframe.llm.simhash import SimHash
from gridframe.llm.workspace import Workspace


class ExactMatchForbiddenStub(SimHash):
    def similar(self, left: str, right: str) -> bool:
        raise AssertionError("a pair reached the exact test")


def test_pivot_skips_exact_comparison_for_unrelated_lines_and_obvious_duplicates(spark):
    # The synthetic lines share a prefix so that their outlines cannot distinguish them.
    rng = random.Random(1)
    matcher = ExactMatchForbiddenStub(0.8, 0.01)
    suffixes = [
        " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
        for _ in range(60)
    ]
    lines = [
        ("shared start " * 5 + suffix).encode()
        for suffix in [*suffixes, suffixes[0] + " more"]
    ]
    rows = [
        (n, matcher.fingerprints([line])[0] + matcher.outline(line), line)
        for n, line in enumerate(lines)
    ]
    contents = spark.createDataFrame(
        rows, "node long, sketch binary, text binary"
    ).coalesce(1)
    members = spark.range(1, len(lines), numPartitions=1).select(
        F.col("id").alias("node"), F.expr("0L AS pivot")
    )
    with Workspace(spark) as workspace:
        assert [
            tuple(edge)
            for edge in matching._pivot_links(
                workspace, members, contents, matcher
            ).collect()
        ] == [(60, 0)]
