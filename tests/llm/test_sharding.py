"""Tests for sharding by extendible hashing, which splits only oversized buckets."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridframe.llm.queries import SHARD_BYTES, sharded_documents
from gridframe.llm.sharding import (
    TASK_BYTES,
    ShardDirectory,
    assign_shards,
    build_directory,
    read_shards,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, read_table, records, collect_tuples

TEXTS = [
    "é" * size
    for size in random.Random(1).choices(
        [0, 5, 40, 450, 700], [1, 20, 20, 2, 0.2], k=1500
    )
]


def reference_shard_assignments(
    rows: list[tuple], limit: int, prefix: str = ""
) -> list[tuple]:
    if len(rows) < 2 or sum(size for _, _, size in rows) <= limit:
        return [(doc_id, f"h{prefix}", len(prefix)) for doc_id, _, _ in rows]
    buckets = {
        child_prefix: [row for row in rows if row[1].startswith(child_prefix)]
        for child_prefix in (f"{prefix}0", f"{prefix}1")
    }
    return [
        assignment
        for child_prefix, bucket in buckets.items()
        for assignment in reference_shard_assignments(bucket, limit, child_prefix)
    ]


def sizes_by_shard(sharded_df) -> dict[str, list[int]]:
    sizes = defaultdict(list)
    for shard, size in collect_tuples(sharded_df.select("shard", "n_bytes")):
        sizes[shard].append(size)
    return sizes


@pytest.mark.parametrize("limit", [1_000, 20_000, 10**9])
def test_shard_assignments_match_recursive_split_reference(spark, limit):
    docs = documents(spark, TEXTS)
    hashed_rows = collect_tuples(
        docs.select(
            "doc_id",
            F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"),
            F.octet_length("text"),
        )
    )
    directory = build_directory(docs, limit)
    assert (0.5**directory.depths).sum() == 1
    assert_rows_equal(
        assign_shards(docs, directory).select("doc_id", "shard", "depth"),
        reference_shard_assignments(hashed_rows, limit),
    )


def test_new_document_splits_only_its_own_bucket(spark):
    corpora = (documents(spark, texts) for texts in (TEXTS, [*TEXTS, "x" * 8_900]))
    before, after = (set(build_directory(docs, 9_000).prefixes()) for docs in corpora)
    (split_prefix,) = before - after
    assert all(prefix.startswith(split_prefix) for prefix in after - before)


def test_hot_keys_overflow_into_shards_within_size_limit(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *[(7, "the same row again")] * 600,
        *((None, text) for text in TEXTS[:150]),
    ]
    written_df = write_shards(documents(spark, rows), str(tmp_path), 2_000)
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    sizes = sizes_by_shard(read_shards(spark, str(tmp_path)))
    assert all(
        sum(doc_sizes) <= 2_000 or len(doc_sizes) == 1 for doc_sizes in sizes.values()
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(sizes) < 60
    directory_rows = records(spark.read.parquet(str(tmp_path / "directory")))
    assert sum(row["n_bytes"] for row in directory_rows) == sum(
        map(sum, sizes.values())
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, ["other"]), str(tmp_path))


def test_report_assigns_every_document_to_shard_within_size_limit(spark, tables):
    report = sharded_documents(spark, tables, max_bytes=200_000)
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()))
        for row in read_table(tables, "documents")
    ]
    assert_rows_equal(report.select("doc_id", "n_bytes"), expected)
    assert max(map(sum, sizes_by_shard(report).values())) <= 200_000


def test_report_shards_largest_dataset_with_default_limit(spark, tables):
    sizes = sizes_by_shard(
        sharded_documents(spark, str(Path(tables).with_name("sf0.1")))
    )
    assert len(sizes) > 8 and max(map(sum, sizes.values())) <= SHARD_BYTES


def test_bytes_per_write_task_stay_bounded_as_corpus_grows():
    for depth in (8, 20):
        ones = np.ones(2**depth, np.int64)
        directory = ShardDirectory(
            np.arange(2**depth) << 62 - depth, depth * ones, 2**20 * ones, ones, 2**21
        )
        assert TASK_BYTES / 2 < directory.sizes.sum() / directory.tasks() <= TASK_BYTES
