"""LSH bucketing: find the sketches that collide with another sketch in at least one band.

Nearly all buckets are singletons, and materializing them as rows would dominate the job. Entries are therefore shuffled
as packed (key, node) arrays, one per task and shard, and only those in shared buckets are expanded into rows.
Nodes prone to false-positive collisions also carry an `outline`, a compact summary used for prefiltering, and are
dropped if it rules out all their candidate matches.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridframe.llm.text import concat_ranges, mix64, batch_slices
from gridframe.llm.workspace import Workspace

ENTRIES_PER_TASK = 2**20
# Buckets with at least this many entries skip the pairwise candidate filter.
CROWD = 256

_KEY_BITS = 62
_PAIR_BATCH_SIZE = 2**15
_PACKED_SCHEMA = pa.schema(
    {"shard": pa.int32(), "entries": pa.binary(), "outlines": pa.binary()}
)

CandidateFilter = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length byte strings to a matrix with one row per string."""
    rows = values.to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), len(rows[0]))


def band_keys(sketches: np.ndarray, num_bands: int, band_bytes: int) -> np.ndarray:
    """Hash each band of each sketch to a bucket key, such that `key % num_bands` is the band index.

    Empty bands (all bits set) get the key -1.
    """
    words = np.full((len(sketches), num_bands, -(-band_bytes // 8) * 8), 255, np.uint8)
    words[:, :, :band_bytes] = sketches[:, : num_bands * band_bytes].reshape(
        len(sketches), num_bands, band_bytes
    )
    words = words.view(np.uint64)
    hashes = mix64(np.arange(num_bands, dtype=np.uint64))
    for word in np.moveaxis(words, 2, 0):
        hashes = mix64(hashes ^ word)
    keys = (hashes >> 64 - _KEY_BITS).view(
        np.int64
    ) // num_bands * num_bands + np.arange(num_bands)
    return np.where((~words).any(axis=2), keys, -1)


def _pack_entries(entries: np.ndarray) -> bytes:
    """Serialize rows of two longs in byte-plane order, so that sorted keys and a task's node ids compress well."""
    return entries.view(np.uint8).T.tobytes()


def _unpack_entries(packed: pa.Scalar) -> np.ndarray:
    return (
        np.frombuffer(packed.as_buffer(), np.uint8)
        .reshape(16, -1)
        .T.copy()
        .view(np.int64)
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: float
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_shards(
    nodes: pa.RecordBatch, num_bands: int, band_bytes: int, num_shards: int
) -> pa.RecordBatch:
    """Pack the nodes' entries into one row per shard. A negative node id flags a node with an outline in `outlines`.

    At most `CROWD` entries per bucket go to the bucket's shard. Overflow entries are known to be shared, so they are
    flagged with a negative key and spread across all shards. This keeps a skewed bucket from overloading any one task.
    """
    keys, node_ids = (
        band_keys(to_byte_matrix(nodes["sketch"]), num_bands, band_bytes).ravel(),
        nodes["node"].to_numpy(),
    )
    order = np.argsort(keys)[np.count_nonzero(keys < 0) :]
    keys, rows, is_overflow = (
        keys[order],
        order // num_bands,
        np.zeros(len(order), bool),
    )
    shard_ids, is_overflow[CROWD:] = (
        keys // (2**_KEY_BITS // num_shards + num_bands),
        keys[CROWD:] == keys[:-CROWD],
    )
    shard_ids[is_overflow], keys[is_overflow] = (
        mix64(node_ids[rows[is_overflow]].view(np.uint64)) % num_shards,
        ~keys[is_overflow],
    )

    encoded_ids = np.where(nodes["outline"].is_valid(), ~node_ids, node_ids)[rows]
    unique_shards, shard_sizes = np.unique(shard_ids, return_counts=True)
    indices_by_shard = np.split(
        np.argsort(shard_ids, kind="stable"), shard_sizes.cumsum()
    )[:-1]
    entries = [
        _pack_entries(np.column_stack([keys[indices], encoded_ids[indices]]))
        for indices in indices_by_shard
    ]
    outlines = nodes["outline"].to_numpy(zero_copy_only=False)
    packed_outlines = [
        b"".join(outlines[rows[indices[encoded_ids[indices] < 0]]])
        for indices in indices_by_shard
    ]
    return pa.record_batch([unique_shards, entries, packed_outlines], _PACKED_SCHEMA)


def _has_candidate_match(
    keys: np.ndarray,
    rows: np.ndarray,
    outlines: np.ndarray,
    candidate_filter: CandidateFilter,
) -> np.ndarray:
    """Return a mask of the entries that may match another entry in their bucket.

    `keys` must be sorted and contain no singletons. `rows` holds each entry's row in `outlines`, or -1 if it has none.
    """
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    indices = np.arange(len(keys))
    is_candidate = np.repeat(
        (sizes >= CROWD) | (np.minimum.reduceat(rows, starts) < 0), sizes
    )
    pair_counts = np.where(
        is_candidate, 0, np.repeat(starts + sizes, sizes) - indices - 1
    )
    for batch in (
        batch_slices(pair_counts, _PAIR_BATCH_SIZE) if pair_counts.any() else ()
    ):
        left = np.repeat(indices[batch], pair_counts[batch])
        right = concat_ranges(indices[batch] + 1, pair_counts[batch])
        candidate_pairs = candidate_filter(outlines, rows[left], rows[right])
        is_candidate[left[candidate_pairs]] = is_candidate[right[candidate_pairs]] = (
            True
        )
    return is_candidate


def _filter_shared_entries(
    shard_batch: pa.RecordBatch, candidate_filter: CandidateFilter
) -> pa.RecordBatch:
    """Return the `bucket` and `node` of the candidate entries in shared buckets. The batch must hold a whole shard."""
    keys, encoded_ids = np.concatenate(
        [_unpack_entries(packed) for packed in shard_batch["entries"]]
    ).T
    num_outlines = np.count_nonzero(encoded_ids < 0)
    outlines = np.frombuffer(b"".join(shard_batch["outlines"].to_pylist()), np.uint8)
    outline_rows = np.where(encoded_ids < 0, np.cumsum(encoded_ids < 0) - 1, -1)
    overflow, order = np.split(np.argsort(keys), [np.count_nonzero(keys < 0)])
    shared = order[
        (np.diff(keys[order], prepend=-1) == 0) | (np.diff(keys[order], append=-1) == 0)
    ]
    shared = shared[
        _has_candidate_match(
            keys[shared],
            outline_rows[shared],
            outlines.reshape(max(num_outlines, 1), -1),
            candidate_filter,
        )
    ]
    selected = np.append(overflow, shared)
    return pa.record_batch(
        [
            np.maximum(column[selected], ~column[selected])
            for column in (keys, encoded_ids)
        ],
        ["bucket", "node"],
    )


def find_shared_buckets(
    workspace: Workspace,
    nodes: DataFrame,
    num_bands: int,
    band_bytes: int,
    candidate_filter: CandidateFilter,
) -> DataFrame:
    """Return the members and `size` of each shared `bucket`, given a materialized table of `node` and `sketch`.

    Nodes may have an `outline`, which `candidate_filter` uses to select the pairs that could be similar. Buckets with
    identical members are deduplicated: the one from the lowest band is kept, and `times` counts the occurrences.
    """
    num_shards = max(1, math.ceil(nodes.count() * num_bands / ENTRIES_PER_TASK))
    rows_per_batch = ENTRIES_PER_TASK / num_bands

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_shards(batch, num_bands, band_bytes, num_shards)
            for batch in _coalesce_batches(batches, rows_per_batch)
        )

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _filter_shared_entries(shard_batch, candidate_filter)
            for shard_batch in _coalesce_batches(batches, math.inf)
        )

    outline_col = (
        F.col("outline")
        if "outline" in nodes.columns
        else F.lit(None).cast("binary").alias("outline")
    )
    packed = nodes.select("node", "sketch", outline_col).mapInArrow(
        pack_partition, from_arrow_schema(_PACKED_SCHEMA)
    )
    entries = workspace.keep(
        packed.repartitionById(num_shards, F.col("shard")).mapInArrow(
            filter_partition, "bucket long, node long"
        )
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    lowest_band_bucket = F.min_by("bucket", F.col("bucket") % num_bands).alias("bucket")
    distinct_buckets = buckets.groupBy("members", "size").agg(
        lowest_band_bucket, F.count("*").alias("times")
    )
    return entries.join(workspace.keep(distinct_buckets.drop("members")), "bucket")
