"""Clustering of similar text units (documents, paragraphs or lines) without materializing all pairs in a bucket.

Identical units are deduplicated into one node. Nodes whose sketches match on a band share a bucket, and any two
similar nodes in a bucket end up in the same connected component. This takes two steps:

1. Compare each member with its bucket's pivot, the most central member. This is linear and connects duplicate groups.
2. If the other members still span several components, split the bucket into blocks of bounded size and compare one
   pair of blocks (a tile) at a time. The largest component is never compared with itself.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.llm.buckets import band_keys, to_byte_matrix, find_shared_buckets
from gridframe.llm.components import connected_components
from gridframe.llm.spans import block_spans
from gridframe.llm.tasks import DOCUMENT_KEY, flat_map_blocks
from gridframe.llm.text import TextBlock, concat_ranges, batch_slices
from gridframe.llm.workspace import Workspace, checkpoint_and_cleanup

UNITS_SCHEMA = (
    "rank long, variant long, start int, end int, digest binary, sketch binary"
)
POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]

BLOCK_BYTES = 2**20
_FINEST_CUT = 16
_MIN_ROW_BYTES = 512
_PREPARED_BYTES = 3 * 2**20
_PAIR_BATCH_SIZE = 2**15
_BROADCAST_WORDS = 2**19
_LINKS_SCHEMA = "left long, right long"
_TILE_KEYS = ["bucket", "low", "high"]


class Matcher(ABC):
    """Base class that defines similarity between units. A sketch starts with `bands` bands of `band_bytes` each."""

    bands: int
    band_bytes: int
    # Optional fast-path check on two prepared texts. It must only accept pairs that `similar` accepts.
    evident: Callable[[Any, Any], bool] | None = None

    def outline(self, text: bytes) -> bytes:
        """Return extra bytes to append to a unit's sketch once it is known to share a bucket."""
        return b""

    @abstractmethod
    def plausible(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs that need an exact comparison, based on the sketch bytes after the bands."""

    def screened(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of candidate pairs that pass a batch text prefilter. Most inputs are non-matches."""
        return np.arange(len(left))

    @abstractmethod
    def prepare(self, text: bytes) -> Any:
        """Convert a unit's text to the representation that `similar` expects."""

    @abstractmethod
    def similar(self, left: Any, right: Any) -> bool:
        """Return whether two prepared texts pass the exact similarity check."""


class _PairVerifier:
    """Verifies candidate pairs. Union-find skips pairs that are already connected, so it emits fewer links than rows."""

    def __init__(
        self, matcher: Matcher, nodes: pa.Array, sketches: pa.Array, texts: pa.Array
    ):
        self.sketches = to_byte_matrix(sketches)
        self._matcher = matcher
        self._nodes = nodes.to_numpy().tolist()
        self._texts = texts
        self._parents = {}
        self._prepared = {}
        self._prepared_bytes = 0

    def compare(
        self, left: np.ndarray, right: np.ndarray, copies_likely: bool = False
    ) -> None:
        """Link similar pairs. If `copies_likely`, link fast-path matches before prefiltering the remaining pairs."""
        candidates = self._matcher.plausible(self.sketches, left, right)
        if copies_likely and self._matcher.evident:
            candidates = candidates[
                self._link(left[candidates], right[candidates], self._matcher.evident)
            ]
        candidates = candidates[
            self._matcher.screened(self._texts, left[candidates], right[candidates])
        ]
        self._link(left[candidates], right[candidates], self._matcher.similar)

    def _link(
        self, left: np.ndarray, right: np.ndarray, predicate: Callable[[Any, Any], bool]
    ) -> np.ndarray:
        """Link the pairs that satisfy `predicate` and return a mask of those that failed it."""
        failed = np.zeros(len(left), bool)
        for i, (left_row, right_row) in enumerate(zip(left.tolist(), right.tolist())):
            roots = self._root(self._nodes[left_row]), self._root(
                self._nodes[right_row]
            )
            if roots[0] == roots[1]:
                continue
            if predicate(self._content(left_row), self._content(right_row)):
                self._parents[max(roots)] = min(roots)
            else:
                failed[i] = True
        return failed

    def first_matches(
        self, left: np.ndarray, right: np.ndarray, matched: set[int]
    ) -> None:
        """Add each left node that is similar to a paired right node to `matched`, skipping nodes already in it."""
        candidates = self._matcher.plausible(self.sketches, left, right)
        for left_row, right_row in zip(
            left[candidates].tolist(), right[candidates].tolist()
        ):
            if self._nodes[left_row] not in matched and self._matcher.similar(
                self._content(left_row), self._content(right_row)
            ):
                matched.add(self._nodes[left_row])

    def links(self) -> pa.RecordBatch:
        endpoints = (self._parents.keys(), self._parents.values())
        return pa.record_batch(
            [pa.array(list(node_ids), pa.int64()) for node_ids in endpoints],
            names=["left", "right"],
        )

    def _root(self, node: int) -> int:
        while (parent := self._parents.get(node)) is not None:
            self._parents[node] = self._parents.get(parent, parent)
            node = parent
        return node

    def _content(self, row: int) -> Any:
        if (node := self._nodes[row]) not in self._prepared:
            if self._prepared_bytes > _PREPARED_BYTES:
                self._prepared, self._prepared_bytes = {}, 0
            text = self._texts[row].as_py()
            self._prepared[node] = self._matcher.prepare(text)
            self._prepared_bytes += len(text)
        return self._prepared[node]


def distinct_units(units: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate units by digest, keeping the first occurrence and assigning it a node id."""
    first = F.min(F.struct(*POSITION_COLUMNS, "end", "sketch", *extra_columns)).alias(
        "first"
    )
    nodes = units.groupBy("digest").agg(first, F.count("*").alias("copies"))
    return nodes.select(
        F.monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
    )


def _find_candidate_buckets(
    workspace: Workspace, nodes: DataFrame, matcher: Matcher
) -> DataFrame:
    return find_shared_buckets(
        workspace, nodes, matcher.bands, matcher.band_bytes, matcher.plausible
    )


def _bucket_members(
    workspace: Workspace, nodes: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the non-pivot members of all shared buckets, each with its bucket's `size` and `pivot`."""
    # Across all bands, an original collides with more of its near-duplicates than any one of them does.
    centrality = F.sum(F.col("size") * F.col("times")).over(Window.partitionBy("node"))
    members = workspace.keep(
        _find_candidate_buckets(workspace, nodes, matcher).withColumn(
            "reach", centrality
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "node"))["node"].alias("pivot")
    )
    return workspace.keep(
        members.drop("reach", "times")
        .join(workspace.keep(pivots), "bucket")
        .where("node != pivot")
    )


class _IdSet:
    """A materialized bitmap of long ids, with one 64-bit word per row. It is broadcast if its row count is small."""

    def __init__(self, workspace: Workspace, ids: DataFrame):
        bits = F.expr("bit_or(shiftleft(1L, CAST(id & 63 AS INT))) AS bits")
        bitmap = ids.toDF("id").groupBy(F.shiftright("id", 6).alias("word")).agg(bits)
        bitmap = workspace.keep(
            bitmap.coalesce(ids.sparkSession.sparkContext.defaultParallelism)
        )
        self._is_small = bitmap.count() <= _BROADCAST_WORDS
        self._words = F.broadcast(bitmap) if self._is_small else bitmap

    def mark(self, df: DataFrame, column: str = "node") -> DataFrame:
        """Add a boolean `listed` column indicating whether the value of `column` is in the set."""
        joined = df.join(self._words, F.shiftright(column, 6) == F.col("word"), "left")
        is_member = F.expr(f"bit_get(bits, CAST({column} & 63 AS INT)) <=> 1")
        return joined.withColumn("listed", is_member).drop("word", "bits")

    def thin(self, df: DataFrame, column: str = "node") -> DataFrame:
        """Prefilter `df` to these ids ahead of a join, but only if that needs no extra shuffle."""
        return (
            self.mark(df, column).where("listed").drop("listed")
            if self._is_small
            else df
        )


def _attach_texts(
    workspace: Workspace, nodes: DataFrame, texts: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return each node's sketch and text. A document is transferred once, however many of its units are needed."""

    def extract_units(block: TextBlock, spans: pa.ListArray) -> list:
        unit_texts = [
            block.data[start:end] for start, end in zip(*block_spans(block, spans))
        ]
        sketches = spans.flatten().field("sketch").to_numpy(zero_copy_only=False)
        sketches = [
            sketch + matcher.outline(text) for sketch, text in zip(sketches, unit_texts)
        ]
        return [spans.flatten().field("node"), sketches, unit_texts]

    doc_spans = nodes.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("node", "sketch", "start", "end")).alias("wanted")
    )
    source_docs = (
        _IdSet(workspace, nodes.select("rank"))
        .thin(texts, "rank")
        .dropDuplicates(DOCUMENT_KEY)
        .join(doc_spans, DOCUMENT_KEY)
    )
    return flat_map_blocks(
        source_docs.select("text", "wanted"),
        extract_units,
        "node long, sketch binary, text binary",
    )


def _join_pair_contents(
    workspace: Workspace, pairs: DataFrame, contents: DataFrame, matcher: Matcher
) -> DataFrame:
    """Join each distinct (`node`, `pivot`) pair to both sides' texts and sketches, with the bands stripped."""
    contents = contents.withColumn(
        "sketch",
        F.substring("sketch", matcher.bands * matcher.band_bytes + 1, 2**31 - 1),
    )
    nodes, pivots = (
        _IdSet(workspace, pairs.select(side)).thin(contents)
        for side in ("node", "pivot")
    )
    pivots = pivots.toDF("pivot", "pivot_sketch", "pivot_text")
    joined = (
        pairs.select("node", "pivot")
        .distinct()
        .join(nodes, "node")
        .join(pivots, "pivot")
    )
    return joined.select(*nodes.columns, *pivots.columns)


def _build_pair_verifier(
    matcher: Matcher, pairs: pa.RecordBatch
) -> tuple[_PairVerifier, np.ndarray, np.ndarray]:
    """Return a verifier for a batch from `_join_pair_contents`, along with its left and right row indices."""
    verifier = _PairVerifier(
        matcher, *map(pa.concat_arrays, zip(pairs.columns[:3], pairs.columns[3:]))
    )
    return verifier, *np.split(np.arange(2 * len(pairs)), 2)


def _pivot_links(
    workspace: Workspace, members: DataFrame, contents: DataFrame, matcher: Matcher
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            verifier, left, right = _build_pair_verifier(matcher, batch)
            verifier.compare(left, right, copies_likely=True)
            yield verifier.links()

    return _join_pair_contents(workspace, members, contents, matcher).mapInArrow(
        verify_pairs, _LINKS_SCHEMA
    )


def _estimate_row_bytes() -> Column:
    return F.greatest(
        F.length("text") + F.length("sketch"), F.lit(_MIN_ROW_BYTES)
    ).alias("weight")


def _block_unresolved_buckets(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member of a multi-component bucket a `block` and the number of blocks to compare with (`meets`).

    The largest component's blocks are numbered last and compared only with the other components' blocks. The smaller
    those components are, the cheaper they are to replicate, so the largest component is split into smaller blocks.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("weight", "component")).alias("largest"),
        F.sum("weight").alias("total"),
    )
    largest_bytes = F.col("largest.weight")
    other_bytes = F.col("total") - F.col("largest.weight")
    num_other_blocks = F.ceil(other_bytes / block_bytes)
    split_bytes = F.least(
        F.greatest(other_bytes, F.lit(block_bytes // _FINEST_CUT)), F.lit(block_bytes)
    )
    num_largest_blocks = F.when(
        F.col("total") > split_bytes, F.ceil(largest_bytes / split_bytes)
    ).otherwise(0)
    in_largest = (F.col("component") == F.col("largest.component")) & (
        num_largest_blocks > 0
    )
    node_hash = F.xxhash64("node")
    return members.join(
        checkpoint_and_cleanup(buckets.where(other_bytes > 0)), "bucket"
    ).select(
        "bucket",
        "node",
        "component",
        F.when(in_largest, num_other_blocks + F.pmod(node_hash, num_largest_blocks))
        .otherwise(F.pmod(node_hash, num_other_blocks))
        .alias("block"),
        F.when(in_largest, num_other_blocks)
        .otherwise(num_other_blocks + num_largest_blocks)
        .alias("meets"),
    )


def _group_ends(batch: pa.RecordBatch, key_columns: list[str]) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of consecutive rows with equal keys."""
    key_changed = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in key_columns], axis=0
    )
    ends = np.append(np.flatnonzero(key_changed) + 1, len(batch))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key_columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch the input so that consecutive rows with equal keys are never split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(
            np.searchsorted(_group_ends(combined, key_columns), len(combined))
        )
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def _tile_pairs(
    batch: pa.RecordBatch,
    right_starts: np.ndarray,
    matcher: Matcher,
    should_compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs, pairing each row with the rows of its tile from `right_starts` onward.

    A pair is emitted only if it satisfies `should_compare`, and only in the first band that both rows share.
    """
    keys = band_keys(to_byte_matrix(batch["sketch"]), matcher.bands, matcher.band_bytes)
    row_indices = np.arange(len(batch))
    keys = np.where(keys < 0, -1 - row_indices[:, None], keys)
    band = batch["bucket"].to_numpy() % matcher.bands
    pair_counts = _group_ends(batch, _TILE_KEYS) - right_starts
    for chunk in batch_slices(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        mask = should_compare(left, right)
        left, right = left[mask], right[mask]
        mask = (keys.take(left, axis=0) == keys.take(right, axis=0)).argmax(
            axis=1
        ) == band[left]
        yield left[mask], right[mask]


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete tiles (pairs of blocks), with each tile's rows sorted by `block`."""
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block"
    )
    return sorted_tiles.mapInArrow(
        lambda batches: map(func, _align_batches_to_groups(batches, _TILE_KEYS)), schema
    )


def _tile_links(blocks: DataFrame, contents: DataFrame, matcher: Matcher) -> DataFrame:
    """Find links between different components within each tile."""

    def find_links(batch: pa.RecordBatch) -> pa.RecordBatch:
        verifier = _PairVerifier(matcher, batch["node"], batch["sketch"], batch["text"])
        component = batch["component"].to_numpy()
        is_diagonal = batch["low"].to_numpy() == batch["high"].to_numpy()
        right_starts = np.where(
            is_diagonal,
            np.arange(len(batch)) + 1,
            _group_ends(batch, [*_TILE_KEYS, "block"]),
        )
        for pairs in _tile_pairs(
            batch,
            right_starts,
            matcher,
            lambda left, right: component[left] != component[right],
        ):
            verifier.compare(*pairs)
        return verifier.links()

    replicated = blocks.join(contents, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return _map_tiles(tiles.drop("meets", "other"), find_links, _LINKS_SCHEMA)


def _attach_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_components(
    workspace: Workspace,
    members: DataFrame,
    contents: DataFrame,
    matcher: Matcher,
    block_bytes: int,
) -> DataFrame:
    components = connected_components(
        _pivot_links(workspace, members, contents, matcher)
    )

    remaining = workspace.keep(
        members.where("size > 2").join(
            _attach_components(
                contents.select("node", _estimate_row_bytes()), components
            ),
            "node",
        )
    )
    blocks = workspace.keep(_block_unresolved_buckets(remaining, block_bytes))
    extra_links = checkpoint_and_cleanup(
        _tile_links(
            blocks, _IdSet(workspace, blocks.select("node")).thin(contents), matcher
        )
    )
    return (
        components
        if extra_links.isEmpty()
        else connected_components(components.union(extra_links))
    )


def find_duplicate_units(
    workspace: Workspace,
    units: DataFrame,
    texts: DataFrame,
    matcher: Matcher,
    block_bytes: int = BLOCK_BYTES,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Return `POSITION_COLUMNS`, `end` and the group's `first_rank` for all but the first unit of each group.

    `units` is a materialized DataFrame with the `UNITS_SCHEMA` columns, and `texts` holds their source documents.
    If `nodes` is given, it must be the `distinct_units` output stored in `workspace`, and `units` needs no sketches.
    """
    nodes = workspace.keep(distinct_units(units)) if nodes is None else nodes
    members = _bucket_members(workspace, nodes, matcher)
    member_ids = _IdSet(workspace, members.select(F.explode(F.array("node", "pivot"))))
    candidates = workspace.keep(
        member_ids.mark(nodes.drop("outline")).where("listed OR copies > 1")
    )
    workspace.release(nodes)
    contents = workspace.keep(
        _attach_texts(workspace, candidates.where("listed"), texts, matcher)
    )

    components = _find_components(workspace, members, contents, matcher, block_bytes)
    linked_ids = _IdSet(
        workspace, components.select(F.explode(F.array("node", "component")))
    )
    grouped = (
        linked_ids.mark(candidates)
        .where("listed OR copies > 1")
        .select("node", "digest", *POSITION_COLUMNS)
    )
    grouped = checkpoint_and_cleanup(_attach_components(grouped, components))
    first_positions = checkpoint_and_cleanup(
        grouped.groupBy("component").agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("first")
        )
    )
    grouped_units = units.join(
        grouped.join(first_positions, "component").select("digest", "first"), "digest"
    )
    duplicates = grouped_units.where(F.struct(*POSITION_COLUMNS) != F.col("first"))
    return duplicates.select(
        *POSITION_COLUMNS, "end", F.col("first.rank").alias("first_rank")
    ).distinct()


def _node_batch(nodes: set[int]) -> pa.RecordBatch:
    return pa.record_batch({"node": pa.array(list(nodes), pa.int64())})


def _find_tile_matches(
    members: DataFrame, contents: DataFrame, matcher: Matcher, block_bytes: int
) -> DataFrame:
    """Return the query nodes (flagged `seeks`) that are similar to an earlier member of their bucket.

    Each block of queries forms a tile with each block of all members. A tile emits each query node at most once.
    """

    def find_matches(batch: pa.RecordBatch) -> pa.RecordBatch:
        rank, variant, start, end, overlapping = (
            np.asarray(batch[name])
            for name in (*POSITION_COLUMNS, "end", "overlapping")
        )

        def should_compare(query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
            is_earlier = end[candidate] <= start[query]
            for sort_key in (variant, rank):
                is_earlier = np.where(
                    sort_key[candidate] == sort_key[query],
                    is_earlier,
                    sort_key[candidate] < sort_key[query],
                )
            return is_earlier & (overlapping[query] | overlapping[candidate])

        verifier = _PairVerifier(matcher, batch["node"], batch["sketch"], batch["text"])
        matched = set()
        for pairs in _tile_pairs(
            batch, _group_ends(batch, [*_TILE_KEYS, "block"]), matcher, should_compare
        ):
            verifier.first_matches(*pairs, matched)
        return _node_batch(matched)

    weights = {
        "lows": F.when(F.col("seeks"), F.col("weight")),
        "highs": F.col("weight"),
    }
    block_counts = [
        F.ceil(F.sum(weight) / block_bytes).alias(name)
        for name, weight in weights.items()
    ]
    rows = members.join(
        checkpoint_and_cleanup(
            members.groupBy("bucket").agg(*block_counts).where("lows > 0")
        ),
        "bucket",
    )
    # Within a tile, block 0 holds the queries and block 1 holds their candidate matches.
    sides = rows.join(contents, "node").withColumn(
        "block", F.expr("explode(sequence(IF(seeks, 0, 1), 1))")
    )
    replicated = sides.withColumn(
        "other", F.expr("explode(sequence(0, IF(block = 0, highs, lows) - 1))")
    )
    low = F.expr("IF(block = 0, pmod(xxhash64(node), lows), other) AS low")
    high = F.expr("IF(block = 0, other, pmod(xxhash64(node), highs)) AS high")
    tiles = replicated.select(
        "bucket",
        low,
        high,
        "block",
        *POSITION_COLUMNS,
        "end",
        "overlapping",
        *contents.columns,
    )
    return _map_tiles(tiles, find_matches, "node long")


def find_units_with_earlier_match(
    workspace: Workspace,
    units: DataFrame,
    texts: DataFrame,
    matcher: Matcher,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `POSITION_COLUMNS` and `end` for each distinct unit that directly matches one ending before it starts.

    Matching is not transitive: units flagged `overlapping` resemble their neighbours, so components would chain across
    text with no repetition. Two unflagged units are never compared. Each unit is first compared with the
    earliest-ending unit in each of its buckets and, if still unmatched, with all others in tiles of bounded size.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            (verifier, left, right), matched = (
                _build_pair_verifier(matcher, batch),
                set(),
            )
            verifier.first_matches(left, right, matched)
            yield _node_batch(matched)

    nodes = workspace.keep(distinct_units(units, "overlapping"))
    positions = nodes.select(*POSITION_COLUMNS, "end", "node", "overlapping")
    start = F.struct(*POSITION_COLUMNS)
    members = workspace.keep(
        _find_candidate_buckets(workspace, nodes, matcher).join(positions, "node")
    )
    end = F.struct(*DOCUMENT_KEY, F.col("end").alias("start")).alias("first_end")
    earliest = F.min(
        F.struct(
            end,
            F.col("node").alias("pivot"),
            F.col("overlapping").alias("pivot_overlapping"),
        )
    )
    has_pairs = F.bool_or("overlapping") & (earliest["first_end"] <= F.max(start))
    buckets = (
        members.groupBy("bucket")
        .agg(earliest.alias("first"), has_pairs.alias("has_pairs"))
        .where("has_pairs")
    )
    members = members.join(
        checkpoint_and_cleanup(buckets.select("bucket", "first.*")), "bucket"
    )
    members = workspace.keep(
        members.withColumn("seeks", F.col("first_end") <= start).drop("first_end")
    )
    contents = workspace.keep(
        _attach_texts(
            workspace, nodes.join(members, "node", "left_semi"), texts, matcher
        )
    )

    pairs = _join_pair_contents(
        workspace,
        members.where("seeks AND (overlapping OR pivot_overlapping)"),
        contents,
        matcher,
    )
    matched = checkpoint_and_cleanup(
        pairs.mapInArrow(verify_pairs, "node long").distinct()
    )
    remaining = members.where("size > 2").join(
        contents.select("node", _estimate_row_bytes()), "node"
    )
    remaining = remaining.join(matched.withColumn("found", F.lit(True)), "node", "left")
    remaining = workspace.keep(
        remaining.withColumn("seeks", F.col("seeks") & F.isnull("found"))
    )
    matched = matched.union(
        checkpoint_and_cleanup(
            _find_tile_matches(remaining, contents, matcher, block_bytes)
        )
    )
    return positions.join(matched, "node", "left_semi").select(*POSITION_COLUMNS, "end")
