"""Tests for WARC archive completeness, deterministic output and integrity checks on read."""

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from gridframe.llm.queries import archived_pages
from gridframe.llm.warc import ArchiveLayout, read_archive, restore_pages, write_archive
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_rows_equal, make_dataframe, read_table, records, utc

FETCHED_AT = utc("2024-05-06T07:08:09")
SMALL_FILE_LAYOUT = ArchiveLayout(file_bytes=6_000, min_shards=4)
PAGES = [
    (
        page_id,
        f"http://example.org/{page_id * 37 % 101}",
        f"<p>{generate_text(page_id % 70, 150)}</p>",
    )
    for page_id in range(100)
]


def pages(spark, rows, partitions: int = 3):
    return make_dataframe(
        spark, "page_id long, url string, html string", rows
    ).repartition(partitions)


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def members(path: Path) -> list[tuple[dict, bytes]]:
    """Return the WARC header fields and content block of each gzip member."""
    remaining, warc_records = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        warc_records.append(
            (dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())), body[:-4])
        )
        remaining = decompressor.unused_data
    return warc_records


def test_files_are_sorted_by_url_rolled_by_size_and_listed_in_manifest(spark, tmp_path):
    manifest = write_archive(
        pages(spark, PAGES), str(tmp_path), FETCHED_AT, SMALL_FILE_LAYOUT
    )
    files = sorted(path for path in tmp_path.iterdir() if path.is_file())
    expected_manifest = [
        (
            file.name,
            len(members(file)) - 1,
            file.stat().st_size,
            hashlib.sha256(file.read_bytes()).hexdigest(),
        )
        for file in files
    ]
    assert_rows_equal(manifest, expected_manifest)
    assert (
        len({name[:11] for name, *_ in expected_manifest}) == 4 < len(files)
        and max(row[2] for row in expected_manifest) <= 6_000
    )

    warc_records = [record for file in files for record in members(file)[1:]]
    assert [fields["WARC-Target-URI"] for fields, _ in warc_records] == sorted(
        url for _, url, _ in PAGES
    )
    fields_by_id = {fields["WARC-Record-ID"]: fields for fields, _ in warc_records}
    for fields, block in warc_records:
        assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{digest(block)}",
        )
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        original = fields_by_id[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert (original["WARC-Type"], original["WARC-Payload-Digest"]) == (
            "response",
            fields["WARC-Payload-Digest"],
        )
    assert_rows_equal(restore_pages(read_archive(spark, str(tmp_path))), PAGES)


def test_output_is_byte_identical_across_partitioning_row_order_and_retries(
    spark, tmp_path
):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    second_dir.mkdir()
    # Simulate partial files left by a failed task.
    for name in (".pages-00000-00000.warc.gz.dead.tmp", "pages-00000-00000.warc.gz"):
        (second_dir / name).write_bytes(b"unfinished")
    write_archive(pages(spark, PAGES, 1), str(first_dir), FETCHED_AT, SMALL_FILE_LAYOUT)
    write_archive(
        with_clashing_columns(pages(spark, PAGES[::-1], 5)),
        second_dir.as_uri(),
        FETCHED_AT,
        SMALL_FILE_LAYOUT,
    )
    assert {f.name: f.read_bytes() for f in first_dir.glob("*.gz")} == {
        f.name: f.read_bytes() for f in second_dir.glob("*.gz")
    }
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages(spark, PAGES[:1]), str(second_dir), FETCHED_AT)
    assert read_archive(spark, str(second_dir)).count() == len(PAGES)


def test_archives_and_restores_edge_case_pages(spark, tmp_path):
    # Synthetic payload and URL containing WARC delimiters.
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://example.org/é b\r\nWARC-Type: x", warc_like_payload),
        (None, "http://example.org/", warc_like_payload),
        *[(4, "http://example.org/", "twice")] * 2,
        (5, "http://example.org/", generate_text(5, 200_000)),
    ]
    write_archive(pages(spark, rows), str(tmp_path), FETCHED_AT, SMALL_FILE_LAYOUT)
    archive_df = read_archive(spark, str(tmp_path))
    expected = [(1, 2), (2, None), (3, None), (None, 3), (4, None), (4, 4), (5, None)]
    assert_rows_equal(archive_df.select("page_id", "refers_to"), expected)
    assert len({row["record_id"] for row in records(archive_df)}) == len(rows)
    restored_df = restore_pages(archive_df)
    assert_rows_equal(
        restored_df.select("page_id", "html"),
        [(page_id, html or "") for page_id, _, html in rows],
    )
    expected_urls = [
        ("about:blank",),
        ("about:blank",),
        ("http://example.org/%C3%A9%20b%0D%0AWARC-Type:%20x",),
    ]
    assert_rows_equal(restored_df.where("page_id <= 3").select("url"), expected_urls)


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, "a", "abc"),
        (2, "b", "abc"),
        (2, "b", "abc"),
        (3, "c", "abcd"),
        (4, "d", "abcd"),
    ]
    write_archive(
        pages(spark, rows), str(tmp_path), FETCHED_AT, ArchiveLayout(revisit_bytes=4)
    )
    assert_rows_equal(
        read_archive(spark, str(tmp_path))
        .where("record_type = 'revisit'")
        .select("page_id"),
        [(3,)],
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path), FETCHED_AT).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda content: content.replace(b"<p>", b"<q>"), "damaged"),
        (lambda content: content.rpartition(b"WARC/1.1")[0], "manifest lists"),
    ],
)
def test_read_rejects_corrupted_file(spark, tmp_path, damage, complaint):
    write_archive(
        pages(spark, PAGES[:3]), str(tmp_path), FETCHED_AT, ArchiveLayout(min_shards=1)
    )
    (file,) = tmp_path.glob("*.gz")
    file.write_bytes(gzip.compress(damage(gzip.decompress(file.read_bytes()))))
    with pytest.raises(PythonException, match=complaint):
        read_archive(spark, str(tmp_path)).count()


def test_report_lists_record_metadata_for_every_page(spark, tables):
    rows = sorted(
        (row["page_id"], (row["html"] or "").encode())
        for row in read_table(tables, "pages")
    )
    max_id_by_payload = {payload: page_id for page_id, payload in rows}
    types_and_refs = [
        (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in rows
    ]
    expected = [
        (page_id, len(payload), digest(payload), *type_and_ref)
        for (page_id, payload), type_and_ref in zip(rows, types_and_refs)
    ]
    assert_rows_equal(archived_pages(spark, tables).drop("file"), expected)
