"""Write pages to WARC files with deterministic names and contents, and read them back.

Records are range-partitioned and sorted by URL, with one task per shard. Each task writes to a temporary path, renames
each completed file, and emits a manifest row for it. The manifest is committed last and only the files it lists are
read, so task failures and retries are safe. The directory must be accessible to PyArrow on every executor.
"""

import gzip
import hashlib
import math
import os
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.tasks import arrow_schema, record_batch, share
from gridframe.llm.warc_records import (
    CaptureKey,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from gridframe.llm.workspace import checkpoint_and_cleanup

MANIFEST_SCHEMA = "file string, records long, file_bytes long, sha256 string"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)

_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_BATCH_ROWS = 256
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard and file sizing for an archive. `shard_bytes` is an uncompressed size and `file_bytes` a compressed size.

    Payloads of at least `revisit_bytes` are deduplicated; smaller ones are always stored in full.
    """

    file_bytes: int = 2**27
    shard_bytes: int = 2**32
    min_shards: int = 16
    revisit_bytes: int = 0


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    uri = (
        path.replace("s3a://", "s3://")
        if urlsplit(path).scheme
        else os.path.abspath(path)
    )
    return FileSystem.from_uri(uri)


def _sample_range_boundaries(index: DataFrame, layout: ArchiveLayout) -> list[str]:
    """Return the inclusive upper sort key of each shard except the last, using a size-weighted, hash-based sample."""
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 0
    num_shards = max(layout.min_shards, math.ceil(total_bytes / layout.shard_bytes))
    interval = F.lit(max(1, total_bytes // (num_shards * _SAMPLES_PER_SHARD)))
    sampled_by_key = index.where(
        F.pmod(F.xxhash64("sort_key"), interval) < weight
    ).groupBy("sort_key")
    sample = (
        sampled_by_key.agg(F.sum(F.greatest(weight, interval)).alias("weight"))
        .toArrow()
        .sort_by("sort_key")
    )
    if not len(sample):
        return []
    cum_weights = np.cumsum(sample["weight"].to_numpy())
    boundary_idx = np.unique(
        cum_weights.searchsorted(
            np.arange(1, num_shards) / num_shards * cum_weights[-1]
        )
    )
    return sample["sort_key"].take(boundary_idx).to_pylist()


def _find_revisits(index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the sort key of each page with a duplicate payload, and the `original` page that stores it."""
    payload_keys = ["size", "sha1", "check"]
    eligible = index.where(F.col("size") >= layout.revisit_bytes)
    original = F.max(F.struct("page_id", "sort_key", "url")).alias("original")
    duplicates = checkpoint_and_cleanup(
        eligible.groupBy(*payload_keys)
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = eligible.join(duplicates, payload_keys).where(
        F.col("sort_key") != F.col("original.sort_key")
    )
    return revisits.select("sort_key", "original").distinct()


def _serialize_records(
    rows: Iterable[dict], date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Serialize sorted rows to WARC records. A row with `original` is a revisit marker preceding its key's pages."""
    for _, group in groupby(rows, itemgetter("sort_key")):
        original, copy_idx = None, 0
        for row in group:
            if row["original"]:
                original = CaptureKey(**row["original"])
                continue
            capture = CaptureKey(row["page_id"], row["sort_key"], row["url"], copy_idx)
            copy_idx = copy_idx + 1
            yield build_page_record(capture, row["payload"], date, original)
            if original is None and len(row["payload"]) >= layout.revisit_bytes:
                original = capture


def _write_shard(
    location: tuple[FileSystem, str],
    shard: int,
    records: Iterator[bytes],
    date: str,
    max_bytes: int,
) -> Iterator[tuple]:
    """Write files that roll over at `max_bytes`, with at least one record each, and yield their manifest rows."""
    (fs, root), file_idx, record = location, 0, next(records, None)
    fs.create_dir(root)
    while record is not None:
        file_name = f"pages-{shard:05d}-{file_idx:05d}.warc.gz"
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}.tmp"
        warcinfo = build_warcinfo_record(file_name, date)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            stream.write(warcinfo)
            while record is not None and (
                record_count == 0 or size + len(record) <= max_bytes
            ):
                stream.write(record)
                checksum.update(record)
                size, record_count, record = (
                    size + len(record),
                    record_count + 1,
                    next(records, None),
                )
        fs.move(temp_path, f"{root}/{file_name}")
        yield file_name, record_count, size, checksum.hexdigest()
        file_idx += 1


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) and return the manifest.

    Among pages with identical payloads, the one with the largest ID becomes a response record and the rest become
    revisit records. Null IDs sort lowest. Ties go to the URL that sorts last, then to the first duplicate row.
    Null `html` is written as an empty payload. URL characters that could break a header are percent-encoded, and a
    missing URL becomes `about:blank`. Other columns are ignored. Empty input produces an empty manifest.
    The write fails if `path` already contains a manifest.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    location = _resolve_filesystem(path)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("long")
    sort_key = F.concat_ws(
        " ",
        *(F.coalesce(col.cast("string"), F.lit("")) for col in (F.col("url"), page_id)),
        "sha1",
    )
    keyed = pages.select(
        page_id, "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    keyed = keyed.withColumn("sort_key", sort_key)
    index = checkpoint_and_cleanup(
        keyed.withColumns(
            {"size": F.length("payload"), "check": F.xxhash64("payload")}
        ).drop("payload")
    )
    boundaries = _sample_range_boundaries(index, layout)
    manifest_schema = arrow_schema(MANIFEST_SCHEMA)
    broadcast_boundaries = share(pages.sparkSession, boundaries)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_left(broadcast_boundaries.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        for shard, rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
        ):
            entries = _write_shard(
                location,
                shard,
                _serialize_records(rows, date, layout),
                date,
                layout.file_bytes,
            )
            yield record_batch(list(zip(*entries)), manifest_schema)

    # Union the revisit markers into the sort, so payloads are shuffled once and never joined.
    with_markers = keyed.drop("sha1").unionByName(
        _find_revisits(index, layout), allowMissingColumns=True
    )
    sharded = with_markers.withColumn(
        "shard", assign_shard("sort_key")
    ).repartitionById(len(boundaries) + 1, "shard")
    ordered = sharded.sortWithinPartitions("sort_key", F.col("original").isNull())
    ordered.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )
    return read_manifest(pages.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per committed file, with its page record count, size and checksum."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one `RECORDS_SCHEMA` row per page. A corrupt file or a manifest record count mismatch fails the job."""
    (fs, root), schema = _resolve_filesystem(path), arrow_schema(RECORDS_SCHEMA)

    def read_file(file_name: str, expected_count: int) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes, count = [], 0, 0
        with fs.open_input_stream(
            f"{root}/{file_name}", compression=None
        ) as raw, gzip.open(raw) as stream:
            for count, page in enumerate(read_pages(stream), 1):
                rows.append((*page, file_name))
                buffered_bytes += _HEADER_BYTES + len(page.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or count == expected_count:
                    yield record_batch(list(zip(*rows)), schema)
                    rows, buffered_bytes = [], 0
        if count != expected_count:
            raise ValueError(
                f"{file_name} has {count} records where the manifest lists {expected_count}"
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from read_file(entry["file"], entry["records"])

    manifest = read_manifest(spark, path)
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for each record from `read_archive`, resolving revisits to their payloads."""
    payloads = records.where("record_type = 'response'").select(
        F.col("record_id").alias("source"), "payload"
    )
    page_refs = records.select(
        "page_id", "url", F.coalesce("refers_to_record", "record_id").alias("source")
    )
    return page_refs.join(payloads, "source").select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )
