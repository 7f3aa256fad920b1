"""Test that large files, archives and documents are read in bounded chunks and match a whole-file read."""

import io
import random
import tracemalloc
import zipfile
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridframe.feeds import demand, exchange, packages, registers
from gridframe.functions.numbers import comma_number
from gridframe.kernels import containers
from gridframe.plans.ingest import bulk
from gridframe.plans.registry import entry_points
from gridframe.sources.blocks import BLOCK_BYTES_SETTING, scan_folder
from gridframe.sources.containers import read_archive_members
from gridframe.sources.delimited import (
    COMMAS,
    SEMICOLONS,
    Dialect,
    Field,
    read_delimited,
)
from gridframe.sources.landed import filter_valid_lines, select_errors
from gridframe.sources.tables import SCHEMAS, Sources
from gridframe.sources.warehouse import read_table
from tests.expected import feeds
from tests.expected.files import rows as csv_rows
from tests.samples.landed import (
    FEEDS,
    TRADE_HEADER,
    archive,
    make_landed_file,
    landed,
    lines,
    shard,
    make_trade_line,
)
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    setting,
    collect_tuples,
    utc,
    write_tables,
)

DIALECTS = {
    "commas": COMMAS,
    "with everything": Dialect(
        comment="#", preamble_lines=2, skip_empty_rows=True, fallback_separator=";"
    ),
}
FILE_SPLITTING_JOBS = [
    "exchange_trades_ingest",
    "exchange_auction_ingest",
    "grid_frequency_ingest",
    "grid_tariff_ingest",
    "smart_meter_ingest",
]


def make_landed_files_df(spark, *contents, name: str = "a.csv"):
    return make_dataframe(
        spark,
        SCHEMAS["landed_files"],
        landed(any=[make_landed_file(name, content) for content in contents]),
    ).coalesce(1)


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("name", DIALECTS)
def test_block_splitting_preserves_rows_of_random_text(spark, name):
    # Fuzz input with opening, closing, escaped and unterminated quotes in every position.
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        ",",
        ";",
        "\n",
        "\n",
        "\r\n",
        "#",
        "a",
        "é🙂",
        "﻿",
    ]
    files_df = make_landed_files_df(
        spark, None, *("".join(rng.choices(tokens, k=i % 70)) for i in range(1_200))
    )
    read = partial(
        read_delimited,
        files_df,
        {"first": Field(0)},
        DIALECTS[name],
        F.upper,
        {"top": F.reverse},
    )
    columns = (
        "file_id",
        "line_no",
        "problem",
        "first",
        "columns",
        "cells",
        F.nullif("top", F.lit("")),
    )
    expected = collect_tuples(read().select(*columns))
    assert sum("\n" in cell for row in expected for cell in row[5] or ()) > 100
    for block_bytes in ("1", "9"):
        with setting(spark, BLOCK_BYTES_SETTING, block_bytes):
            assert_rows_equal(read().select(*columns), expected)


@pytest.mark.parametrize("is_landed", [True, False])
def test_package_refresh_splits_large_file_across_tasks(
    spark, tmp_path, warehouse, is_landed
):
    header = "DateTime(UTC)\tResolutionCode\tAreaDisplayName\tAreaTypeCode\tTotalLoad[MW]\tUpdateTime(UTC)"
    areas = ["AA", '"B\nB"', '"C\t""x""\r\n\nC"']
    days = [f"2024-10-{day:02}" for day in range(1, 31)] + ["n/e"]
    text = lines(
        header,
        *(
            f"{days[n % 31]}\tPT60M\t{areas[n % 3]}\tBZN\t{n}\t2024-11-01"
            for n in range(30_000)
        ),
    )
    input_dir = write_tables(
        tmp_path / "tables",
        landed_files=landed(load_package=[make_landed_file("2024_10_load.csv", text)]),
    )
    (package_dir := tmp_path / "plain files").mkdir()
    (package_dir / "2024_10_load.csv").write_bytes(text.encode())
    (package_dir / "2023_01_load.csv").write_text(
        lines(header, "2023-01-01\tPT60M\tAA\tBZN\t1\t2024-11-01")
    )

    with setting(spark, BLOCK_BYTES_SETTING, "20000"), setting(
        spark, "spark.sql.files.maxPartitionBytes", "100k"
    ):
        result_df = bulk.bulk_package_refresh(
            spark,
            input_dir,
            warehouse,
            package_dir=None if is_landed else str(package_dir),
        )
        assert (
            not is_landed
            or count_nonempty_partitions(
                packages.LOAD.read(Sources(spark, input_dir).landed("load_package"))
            )
            > 1
        )
    numbered_rows = list(enumerate(csv_rows(text, "\t")))[1:]
    latest_load_by_key = {
        (utc(row[0]), row[2]): float(row[4])
        for _, row in numbered_rows
        if row[0] != "n/e"
    }
    assert_rows_equal(
        result_df.select("ts", "area", "load_mw"),
        [(*key, load) for key, load in latest_load_by_key.items()],
    )
    rejected_df = read_table(spark, f"{warehouse}/problems/load_package").select(
        "line_no"
    )
    assert_rows_equal(
        rejected_df, [(line_no,) for line_no, row in numbered_rows if row[0] == "n/e"]
    )


def test_folder_scan_splits_large_file_and_handles_mixed_schemas(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        lines("id; Load [M.W]", *(f'{n};"{n},5"' for n in range(20_000)))
    )
    (tmp_path / "other.csv").write_text("﻿load [m.w];absent\n<html>;x")
    (tmp_path / "page.csv").write_text(
        lines("<!DOCTYPE html>", *["<p>more</p>"] * 20_000)
    )
    (tmp_path / "refused.csv").write_text(lines("id", *map(str, range(20_000))))
    fields = {
        "id": Field(0),
        "mw": Field("load [m.w]", comma_number, essential=True),
        "absent": Field("absent"),
    }
    with setting(spark, "spark.sql.files.maxPartitionBytes", "50k"):
        parsed_df = read_delimited(
            scan_folder(spark, str(tmp_path), "plain"), fields, SEMICOLONS
        )
    assert count_nonempty_partitions(parsed_df.where("file_name = 'big.csv'")) > 3
    expected = [("big.csv", n + 1, str(n), n + 0.5, None) for n in range(20_000)]
    expected.append(("other.csv", 1, "<html>", None, "x"))
    assert_rows_equal(
        filter_valid_lines(parsed_df).select("file_name", "line_no", *fields), expected
    )
    expected_errors = [
        ("page.csv", "HTML error page"),
        ("refused.csv", "no column load [m.w]"),
    ]
    assert_rows_equal(
        select_errors(parsed_df).select("file_name", "problem"), expected_errors
    )


@pytest.fixture(scope="module")
def tiny_blocks(spark, tmp_path_factory):
    """Return a session that splits files after every line and a directory of edge-case files for all feeds."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_SETTING, "1")
    return session, write_tables(
        tmp_path_factory.mktemp("odd"), landed_files=landed(**FEEDS)
    )


@pytest.mark.parametrize("name", FILE_SPLITTING_JOBS)
def test_loader_matches_reference_with_tiny_blocks(tiny_blocks, side_by_side, name):
    session, input_dir = tiny_blocks
    side_by_side(
        lambda name: assert_rows_equal(
            entry_points()[name](session, input_dir), getattr(feeds, name)(input_dir)
        ),
        name,
    )


def test_archive_members_and_blocks_are_distributed_across_partitions(spark):
    members = {
        f"m{n}_csv": lines(
            TRADE_HEADER, make_trade_line(str(n), "2024-11-01T10:00", "1")
        )
        for n in range(40)
    }
    trades_df = exchange.read_trades(make_landed_files_df(spark, archive(**members)))
    assert count_nonempty_partitions(trades_df) > 3
    assert_rows_equal(
        trades_df.select("member_no", "member_count", "trade_id"),
        [(n + 1, 40, str(n)) for n in range(40)],
    )

    with setting(spark, BLOCK_BYTES_SETTING, "1000"):
        blocks_df = read_archive_members(
            make_landed_files_df(spark, archive(big_csv="123456789\n" * 4_000))
        ).rows
    assert count_nonempty_partitions(blocks_df) > 1
    assert_rows_equal(
        blocks_df.select("block_no", F.length("content")),
        [(block_no, 1_000) for block_no in range(40)],
    )


def test_archive_with_corrupt_member_is_rejected_without_replacing_data(spark):
    def make_readings_zip(*meters: str, compression: int = zipfile.ZIP_STORED) -> bytes:
        with zipfile.ZipFile(buffer := io.BytesIO(), "w", compression) as zip_file:
            for meter in meters:
                zip_file.writestr(
                    f"{meter}.csv",
                    lines("meter,tariff,DateTime,kwh", f"{meter},Std,2024-11-01,0.125"),
                )
        return buffer.getvalue()

    # Corrupt the later archives by altering the last member's data, altering its header, and truncating the file.
    valid_zip = make_readings_zip("b", "c", "d")
    corrupt_zips = [
        b"0.777".join(valid_zip.rsplit(b"0.125", 1)),
        b"XX".join(valid_zip.rsplit(b"\x03\x04", 1)),
    ]
    files_df = make_landed_files_df(
        spark,
        make_readings_zip("a", compression=zipfile.ZIP_LZMA),
        *corrupt_zips,
        valid_zip[:-30],
        name="a.zip",
    )
    parsed_df = demand.read_meter_readings(files_df)
    assert_rows_equal(
        filter_valid_lines(parsed_df).select("file_id", "meter"), [(1, "a")]
    )
    assert_rows_equal(
        select_errors(parsed_df).select("file_id", "problem"),
        [(n, containers.CORRUPT_ZIP_MESSAGE) for n in (2, 3, 4)],
    )
    assert [containers.is_zip(content) for content in (valid_zip, *corrupt_zips)] == [
        True,
        False,
        False,
    ]


def test_archive_member_is_batched_by_uncompressed_size():
    (member,) = containers.packed_members(
        archive(a_csv=("0" * 1023 + "\n") * 12 * 1024)
    )
    compressed_batch = pa.record_batch(
        {
            "file_id": [1],
            "content": [bytes(member["content"])],
            "packing": [member["packing"]],
        }
    )
    decompress = partial(containers.inflated_blocks, 2**21)
    schema = pa.schema({"content": pa.binary()})
    assert list(
        map(
            len,
            containers.open_batches(
                decompress, ["content", "packing"], schema, iter([compressed_batch])
            ),
        )
    ) == [2, 2, 2]


def test_xml_shard_parsing_bounds_row_size_batch_size_and_memory(spark):
    def measure_memory_usage(record_count: int) -> tuple[int, int]:
        content = shard(
            *(
                f"<Id>{n:06}</Id><Name>Süd &amp; Nord</Name>"
                for n in range(record_count)
            )
        )
        input_batches = iter([pa.record_batch({"file_id": [1], "content": [content]})])
        schema = pa.schema(
            {"line_no": pa.int32(), "fields": pa.map_(pa.string(), pa.string())}
        )
        output_batches = containers.open_batches(
            containers.xml_children, ["content"], schema, input_batches
        )
        tracemalloc.start()
        batch_sizes = [(len(batch), batch.nbytes) for batch in output_batches]
        peak_bytes = tracemalloc.get_traced_memory()[1] - len(content)
        tracemalloc.stop()
        assert sum(row_count for row_count, _ in batch_sizes) == record_count
        return max(nbytes for _, nbytes in batch_sizes), peak_bytes

    (small_batch_bytes, small_peak_bytes), (large_batch_bytes, large_peak_bytes) = (
        measure_memory_usage(10_000),
        measure_memory_usage(40_000),
    )
    assert (
        large_batch_bytes == small_batch_bytes
        and large_peak_bytes < 1.2 * small_peak_bytes
    )

    files_df = make_landed_files_df(
        spark, shard(*(f"<Id>{n}</Id>" for n in range(5_000))), name="Solar_1.xml"
    )
    parsed_df = registers.read_registry_records(files_df).selectExpr(
        "line_no", "explode(fields)"
    )
    assert_rows_equal(parsed_df, [(n + 1, "Id", str(n)) for n in range(5_000)])
