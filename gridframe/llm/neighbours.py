"""Approximate nearest neighbour search by inner product, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. A sample of the queries is answered
by brute force, and the number of leaves visited per query is increased until that sample reaches the target recall.
Leaves are packed into shards of bounded size. Each query is sent once to every shard that holds a leaf it visits,
where a task keeps the shard in memory and streams the queries against it.

Rows are dropped if their id is null, or their vector is null, all zeros, contains a null or non-finite entry, or does
not have the most common dimension. Rows are deduplicated by id, keeping the greatest vector.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.kmeans_tree import KMeansTree
from gridframe.llm.tasks import share
from gridframe.llm.text import sizes_to_bounds, concat_ranges
from gridframe.llm.vectors import (
    to_matrix,
    bounded_batches,
    inner_products,
    is_finite,
    most_common_width,
)
from gridframe.llm.workspace import checkpoint_and_cleanup
from gridframe.operators.ranking import latest_per_key, top_k

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
SAMPLE_BYTES = 2**24
SHARD_BYTES = 2**26

_MATCHES_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_EXPANSION_FACTOR = 1.1
_SCORE_BATCH_SIZE = 2**20


class _IndexShard:
    """An in-memory index shard, sorted by leaf.

    Only the first `k + 1` duplicates of a vector are kept, since the rest can never appear in a top-k result.
    """

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int, k: int):
        ids = rows["vec_id"].to_numpy()
        leaves = rows["leaf"].to_numpy()
        vectors = to_matrix(rows["embedding"], width)
        vector_codes = np.unique(
            vectors.view(f"V{8 * width}").ravel(), return_inverse=True
        )[1]
        order = np.lexsort((ids, vector_codes, leaves))
        keys = leaves[order].astype(np.int64) << 32 | vector_codes[order]
        order = order[np.arange(len(order)) - np.searchsorted(keys, keys) <= k]
        self._ids = ids[order]
        self._leaves = leaves[order]
        self._vectors = vectors[order]
        self._k = k

    def _parts(self, query_batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield (query indices, row slice) per requested leaf, or one full scan if there is no `leaves` column."""
        if "leaves" not in query_batch.schema.names:
            yield np.arange(len(query_batch)), slice(0, len(self._ids))
            return
        leaf_ids = query_batch["leaves"].flatten().to_numpy()
        query_idx = query_batch["leaves"].value_parent_indices().to_numpy()
        order = np.argsort(leaf_ids, kind="stable")
        leaves, group_starts = np.unique(leaf_ids[order], return_index=True)
        starts, stops = (
            np.searchsorted(self._leaves, leaves, side) for side in ("left", "right")
        )
        yield from zip(
            np.split(query_idx[order], group_starts[1:]), map(slice, starts, stops)
        )

    def matches(self, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the top `k` rows for each query.

        Candidates are selected by fast matrix multiplication with a rounding tolerance, then reranked by exact score.
        """
        k = self._k
        ids = query_batch["vec_id"].to_numpy()
        width = self._vectors.shape[1]
        queries = to_matrix(query_batch["embedding"], width)
        tolerance = (
            4
            * width
            * np.finfo(float).eps
            * np.abs(queries).sum(axis=1)
            * np.abs(self._vectors).max()
        )
        # Keep k + 1 scores, since a query may match its own row.
        top_scores = np.full((len(ids), k + 1), -np.inf)
        candidates = []
        for query_group, rows in self._parts(query_batch):
            for chunk in np.array_split(
                query_group,
                len(query_group) * (rows.stop - rows.start) // _SCORE_BATCH_SIZE + 1,
            ):
                scores = queries[chunk] @ self._vectors[rows].T
                top_scores[chunk] = np.partition(
                    np.hstack([top_scores[chunk], scores]), -k - 1
                )[:, -k - 1 :]
                query_idx, row_idx = np.nonzero(
                    scores >= (top_scores[chunk, 0] - tolerance[chunk])[:, None]
                )
                candidates.append(
                    (chunk[query_idx], rows.start + row_idx, scores[query_idx, row_idx])
                )
        query_idx, row_idx, scores = map(np.concatenate, zip(*candidates))
        keep_mask = (scores >= (top_scores[:, 0] - tolerance)[query_idx]) & (
            ids[query_idx] != self._ids[row_idx]
        )
        query_idx = query_idx[keep_mask]
        row_idx = row_idx[keep_mask]
        scores = inner_products(queries, self._vectors, query_idx, row_idx)
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        columns = [
            ids[query_idx[order]],
            self._ids[row_idx[order]],
            scores[order],
            self._leaves[row_idx[order]],
        ]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score", "leaf"])


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    finite_df = vectors_df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id") & is_finite()
    )
    return finite_df.where(
        (F.array_min("embedding") != 0) | (F.array_max("embedding") != 0)
    )


def _deduplicate_vectors(valid_df: DataFrame, width: int) -> DataFrame:
    return latest_per_key(
        valid_df.where(F.size("embedding") == width), ["vec_id"], ["embedding"]
    )


def _sample_by_hash(
    rows: DataFrame, n_rows: int, sample_size: int, seed: int
) -> pa.Table:
    """Sample up to `sample_size` of `n_rows` rows by id hash, prefiltering so that few extra rows are transferred."""
    hash_fraction = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(2**52)) / 2**52
    candidates_df = rows.where(
        hash_fraction < (sample_size + 4 * math.sqrt(sample_size) + 32) / n_rows
    )
    return (
        candidates_df.orderBy(hash_fraction, "vec_id")
        .limit(sample_size)
        .select("vec_id", "embedding")
        .toArrow()
    )


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    return top_k(matches_df, [F.desc("score"), "vec_id"], k, ["query_id"], name="rank")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches wherever the sort key `turn` changes, yielding (sort key, batch slice) pairs."""
    for batch in batches:
        sort_keys = batch["turn"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(sort_keys, prepend=-1)), len(sort_keys)]
        ):
            yield sort_keys[start], batch[start:stop]


class Calibration(NamedTuple):
    """The number of leaf `visits` per query, and the `recall` it achieved on a sample of `probes` queries."""

    visits: int
    recall: float
    probes: int


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, the checkpointed `rows` with their assigned `leaf`, and the leaf row counts indexed by node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        branching: int = 32,
        leaf_size: int = 64,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> "TreeIndex | None":
        """Build an index over all valid rows, or return None if there are none.

        The tree is fitted on a sample of up to `sample_bytes` of double-precision vectors, with at most `leaf_size`
        sampled vectors per leaf. This also bounds the size of the tree, which is broadcast.
        """
        if branching < 2 or leaf_size < 1:
            raise ValueError(
                "a node needs room for two children, and a leaf for one point"
            )
        valid_df = _filter_valid_vectors(vectors_df)
        width, count = most_common_width(valid_df)
        if not count:
            return None
        index_df = checkpoint_and_cleanup(_deduplicate_vectors(valid_df, width))
        sample = _sample_by_hash(
            index_df, index_df.count(), max(1, sample_bytes // (8 * width)), seed=1
        )
        tree = KMeansTree.fit(
            to_matrix(sample["embedding"], width), branching, leaf_size
        )
        tree_bc = share(vectors_df.sparkSession, tree)

        @F.arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree_bc.value.leaves_of(to_matrix(embeddings, width)))

        index_df = checkpoint_and_cleanup(
            index_df.withColumn("leaf", assign_leaf("embedding"))
        )
        sizes = np.zeros(len(tree.centres), np.int64)
        leaf_counts = index_df.groupBy("leaf").count().toArrow()
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        return cls(tree, index_df, sizes)

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.tree.centres.shape[1]

    def admit(self, queries_df: DataFrame) -> DataFrame:
        """Filter, deduplicate and checkpoint the queries for use in `calibrate` and `search`."""
        return checkpoint_and_cleanup(
            _deduplicate_vectors(_filter_valid_vectors(queries_df), self.width)
        )

    def _brute_force(self, probes: pa.RecordBatch, k: int) -> DataFrame:
        probes_bc = share(self.rows.sparkSession, probes)
        width = self.width

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _IndexShard(batch, width, k).matches(probes_bc.value)
                for batch in bounded_batches(batches, width)
            )

        return _rank_matches(self.rows.mapInArrow(scan_partition, _MATCHES_SCHEMA), k)

    def calibrate(
        self, queries_df: DataFrame, k: int, target_recall: float, probes: int = 256
    ) -> Calibration:
        """Tune the number of leaf visits on a sample of up to `probes` queries.

        Visits increase until the mean recall minus two standard errors reaches `target_recall`.
        """
        n_queries = queries_df.count()
        if not n_queries:
            return Calibration(1, 1.0, 0)
        (probe_batch,) = (
            _sample_by_hash(queries_df, n_queries, probes, seed=2)
            .combine_chunks()
            .to_batches()
        )
        ground_truth = (
            self._brute_force(probe_batch, k).select("query_id", "leaf").toArrow()
        )
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        leaf_ranks = []
        for probe_id, vector in zip(
            probe_batch["vec_id"].to_numpy(),
            to_matrix(probe_batch["embedding"], self.width),
        ):
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_first(vector))
            }
            leaf_ranks.append(
                np.array(
                    [rank_by_leaf[leaf] for leaf in true_leaves[query_ids == probe_id]]
                )
            )

        visits = 1
        while True:
            recalls = np.array(
                [(ranks < visits).mean() if len(ranks) else 1.0 for ranks in leaf_ranks]
            )
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(leaf_ranks))
                >= target_recall
            ):
                return Calibration(visits, float(recalls.mean()), len(leaf_ranks))
            visits = math.ceil(_EXPANSION_FACTOR * visits)

    def _visitors(
        self, queries_df: DataFrame, k: int, visits: int, rows_per_shard: int
    ) -> DataFrame:
        """Route queries to shards, returning one row per query and `shard` with the `leaves` to search there."""
        routing_bc = share(queries_df.sparkSession, (self.tree, self.sizes))
        width = self.width

        def select_leaves(leaves: Iterator[int], sizes: list[int]) -> Iterator[int]:
            n_candidates = 0
            for n_visited, leaf in enumerate(leaves, 1):
                n_candidates += sizes[leaf]
                if sizes[leaf]:
                    yield leaf
                if n_visited >= visits and n_candidates > k:
                    return

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree = routing_bc.value[0]
            sizes = routing_bc.value[1].tolist()
            bounds = sizes_to_bounds(routing_bc.value[1])
            for batch in bounded_batches(batches, max(width, visits)):
                routes = [
                    sorted(select_leaves(tree.best_first(vector), sizes))
                    for vector in to_matrix(batch["embedding"], width)
                ]
                leaves = np.concatenate(routes)
                query_idx = np.repeat(np.arange(len(batch)), list(map(len, routes)))
                first_shard = bounds[leaves] // rows_per_shard
                n_shards = (bounds[leaves + 1] - 1) // rows_per_shard - first_shard + 1
                shards = concat_ranges(first_shard, n_shards)
                leaves = np.repeat(leaves, n_shards)
                query_idx = np.repeat(query_idx, n_shards)
                starts = np.flatnonzero(
                    np.diff(shards, prepend=-1) | np.diff(query_idx, prepend=-1)
                )
                leaf_lists = pa.ListArray.from_arrays(
                    np.append(starts, len(leaves)), leaves.astype(np.int32)
                )
                columns = [
                    *batch.take(query_idx[starts]).columns,
                    shards[starts],
                    leaf_lists,
                ]
                yield pa.record_batch(
                    columns, names=["vec_id", "embedding", "shard", "leaves"]
                )

        embedding_type = queries_df.schema["embedding"].dataType.simpleString()
        return queries_df.mapInArrow(
            route_queries,
            f"vec_id long, embedding {embedding_type}, shard long, leaves array<int>",
        )

    def search(
        self, queries_df: DataFrame, k: int, visits: int, shard_bytes: int = SHARD_BYTES
    ) -> DataFrame:
        """Return each query's top `k` matches in its first `visits` leaves, searching more if needed to find `k`."""
        width = self.width
        n_rows = int(self.sizes.sum())
        parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
        rows_per_shard = max(
            1, min(shard_bytes // (8 * width), math.ceil(n_rows / parallelism))
        )
        # Leaves are laid out contiguously and each row is hashed to an offset within its leaf, so a skewed leaf is
        # split across several shards.
        layout = pa.table(
            {
                "leaf": np.arange(len(self.sizes)),
                "first": sizes_to_bounds(self.sizes)[:-1],
                "size": self.sizes,
            }
        )
        joined_df = self.rows.join(
            F.broadcast(queries_df.sparkSession.createDataFrame(layout)), "leaf"
        )
        sharded_df = joined_df.withColumn(
            "shard",
            F.expr(f"(first + pmod(xxhash64(vec_id), size)) div {rows_per_shard}"),
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_key = shard = None
            for sort_key, runs in groupby(_runs(batches), key=lambda run: run[0]):
                group_batches = (batch for _, batch in runs)
                if sort_key % 2 == 0:
                    loaded_key = sort_key
                    shard = _IndexShard(
                        pa.Table.from_batches(list(group_batches)), width, k
                    )
                elif loaded_key == sort_key - 1:
                    yield from map(
                        shard.matches, bounded_batches(group_batches, max(width, 8 * k))
                    )

        routed_df = self._visitors(
            queries_df.repartition(
                max(parallelism, queries_df.count() // rows_per_shard)
            ),
            k,
            visits,
            rows_per_shard,
        )
        combined_df = sharded_df.drop("first", "size").unionByName(
            routed_df, allowMissingColumns=True
        )
        keyed_df = combined_df.withColumn(
            "turn", 2 * F.col("shard") + F.isnull("leaf").cast("long")
        )
        partitioned_df = keyed_df.repartitionById(
            math.ceil(n_rows / rows_per_shard), F.col("shard").cast("int")
        )
        matches_df = partitioned_df.sortWithinPartitions("turn").mapInArrow(
            search_partition, _MATCHES_SCHEMA
        )
        return _rank_matches(matches_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )


def nearest_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Find each query's approximate top `k` neighbours by inner product, excluding the row with its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`. All rows are returned if there are fewer than
    `k`, and none for an empty table. Ties go to the smaller id. The fraction of true neighbours found is approximately
    `recall` or higher.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive and recall in (0, 1]")
    index = TreeIndex.build(vectors_df)
    if index is None:
        return vectors_df.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA)
    queries_df = index.admit(queries_df)
    return index.search(queries_df, k, index.calibrate(queries_df, k, recall).visits)
