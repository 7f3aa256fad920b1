"""Tests that small incremental batches read and rewrite little of a large table and skip already processed data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridframe.functions.times import DAY, shift_time
from gridframe.operators.aggregates import coverage_summary
from gridframe.operators.ranking import latest_per_key
from gridframe.plans.ingest import (
    balancing,
    bulk,
    demand,
    exchange,
    market_apis,
    registers,
    solar,
    steps,
)
from gridframe.sources import warehouse as warehouse_module
from gridframe.sources.summaries import replace_indexed_groups
from gridframe.sources.warehouse import BUCKETS_SETTING, Warehouse, read_table
from tests.expected import feeds
from tests.samples.landed import (
    ERROR_PAGE,
    FEEDS,
    archive,
    make_landed_file,
    landed,
    lines,
)
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    count_scanned_rows,
    setting,
    collect_tuples,
    unreadable,
    utc,
    write_tables,
)

T0 = utc("2024-01-01")
MONTHS = ("2024-01", "2024-02", "2024-03")


def list_data_files(table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def notices(spark, start: int, stop: int, version: int = 1, step: int = 1):
    """Build keyed rows with a hard-to-compress text column."""
    key = F.col("id").cast("string")
    columns = [
        key.alias("key"),
        F.lit(version).alias("version"),
        F.sha2(key, 512).alias("text"),
    ]
    return spark.range(start, stop, step).select(*columns)


def test_bucket_count_scales_with_size_and_upsert_rewrites_only_affected_buckets(
    spark, warehouse
):
    table = Warehouse(spark, warehouse).table("notices", ["key"], by_hash="key")
    table.upsert(notices(spark, 0, 100))
    assert len(list_data_files(table)) == 4
    table.upsert(notices(spark, 50, 60_000))
    files_before = list_data_files(table)
    updates_df = notices(spark, 0, 60_000, version=2, step=10_000)
    affected_partitions = {
        f"part_bucket={bucket}" for bucket in table.partitions_of(updates_df)
    }
    assert len(files_before) == 4 + 32

    with unreadable(
        path for path in files_before if path.parent.name not in affected_partitions
    ):
        table.upsert(updates_df, newer_by=["version"])
    assert {
        path.parent.name for path in files_before ^ list_data_files(table)
    } == affected_partitions
    assert_rows_equal(
        read_table(spark, table.path).groupBy("version").count(), [(1, 59_994), (2, 6)]
    )


def test_bucket_count_is_configurable(spark, warehouse):
    with setting(spark, BUCKETS_SETTING, "3"):
        Warehouse(spark, warehouse).publish(
            "notices", notices(spark, 0, 10_000), by_hash="key"
        )
    assert sorted(path.name for path in Path(warehouse).glob("*/part_*")) == [
        f"part_of_3={n}" for n in range(3)
    ]


def test_indexed_keys_prune_files_and_can_move_between_partitions(
    spark, warehouse, monkeypatch
):
    table = Warehouse(spark, warehouse).table(
        "trades", ["key"], by_time="ts", period="day", indexed="key"
    )
    day_offset = F.col("key").cast("int") % 40
    table.upsert(
        notices(spark, 0, 40_000).withColumn(
            "ts", shift_time(F.lit(T0), DAY, day_offset)
        )
    )
    updates_df = notices(spark, 7, 1_200, version=2, step=40).union(
        notices(spark, 50_000, 50_500, version=2)
    )

    matched_df = table.read_matching(updates_df.select("key"))
    assert (
        len(matched_df.collect()) == 30
        and 1_000 <= count_scanned_rows(matched_df) <= 2_000
    )
    with_null_key_df = updates_df.withColumns(
        {"ts": F.lit(T0), "key": F.nullif("key", F.lit("50000"))}
    )
    table.upsert(with_null_key_df)
    table.upsert(with_null_key_df.withColumn("version", F.lit(3)))
    monkeypatch.setattr(warehouse_module, "MAX_PUSHED_VALUES", 100)
    table.upsert(with_null_key_df.withColumn("ts", F.lit(T0 + DAY)))
    totals = table.read().groupBy("version").agg(F.count("*"), F.min("ts"))
    assert_rows_equal(totals, [(1, 39_970, T0), (2, 530, T0 + DAY)])


def _meters(month: str, value: int) -> bytes:
    return archive(
        a_csv=lines("meter,tariff,DateTime,kwh", f"M,Std,{month}-15 10:00,{value}")
    )


def _frequency(month: str, value: int) -> bytes:
    return archive(a_csv=f"15.{month[5:]}.2024 10:00:00;{value}")


@pytest.mark.parametrize(
    ("job", "feed", "table", "content"),
    [
        (demand.smart_meter_ingest, "smart_meters", "meter_readings", _meters),
        (
            balancing.grid_frequency_ingest,
            "grid_frequency",
            "grid_frequency",
            _frequency,
        ),
    ],
)
def test_reingesting_file_reads_only_its_partitions(
    spark, deliver, warehouse, job, feed, table, content
):
    job(
        spark,
        deliver(
            **{
                feed: [
                    make_landed_file(f"{month}.zip", content(month, 1))
                    for month in MONTHS
                ]
            }
        ),
        warehouse,
    )
    second_batch = [
        make_landed_file("2024-02.zip", content("2024-03", 2)),
        make_landed_file("new.zip", content("2024-01", 3)),
    ]
    with unreadable(Path(warehouse, table).glob("part_month=20240[13]/*.parquet")):
        readings = job(spark, deliver(**{feed: second_batch}), warehouse)
    assert_rows_equal(
        readings.select(F.month("ts"), readings.columns[-1]),
        [(1, 1), (1, 3), (3, 1), (3, 2)],
    )


def test_missing_span_index_is_built_from_existing_table(spark, warehouse):
    store = Warehouse(spark, warehouse)
    schema = "file_name string, ts timestamp"
    table = store.table("rows", by_time="ts")
    batch_df = make_dataframe(spark, schema, [("a", T0 + 99 * DAY)])
    table.replace(make_dataframe(spark, schema, [("a", T0), ("a", None), ("b", T0)]))
    replace_indexed_groups(store, table, batch_df, batch_df.select("file_name"))
    assert_rows_equal(table.read(), [("a", T0 + 99 * DAY), ("b", T0)])


def test_balancing_ingest_and_summaries_read_only_download_window(
    spark, deliver, warehouse, stored
):
    def make_daily_download(month: str, value: int) -> dict:
        text = lines(
            "Datum;Zeitzone;von;bis;Einheit;Nord",
            f"15.{month[5:]}.2024;UTC;10:00;10:15;MW;{value}",
        )
        return make_landed_file("a.csv", text, "x", f"{month}-15", f"{month}-16")

    balancing.balancing_values_ingest(
        spark,
        deliver(balancing=[make_daily_download(month, 1) for month in MONTHS]),
        warehouse,
    )
    with unreadable(
        Path(warehouse, "balancing_values").glob("part_month=20240[13]/*.parquet")
    ):
        values = balancing.balancing_values_ingest(
            spark, deliver(balancing=[make_daily_download("2024-02", 2)]), warehouse
        )
    assert_rows_equal(
        values.select(F.month("ts_from"), "value"), [(1, 1), (2, 2), (3, 1)]
    )
    assert_rows_equal(
        stored("balancing_latest").select("endpoint", "ts_from"),
        [("x", utc("2024-03-15 10:00"))],
    )
    assert_rows_equal(
        stored("balancing_coverage").select("row_count", "first_ts"),
        [(3, utc("2024-01-15 10:00"))],
    )


def test_incremental_summaries_match_full_recompute_and_read_only_changed_files(
    spark, warehouse, stored
):
    store = Warehouse(spark, warehouse)
    schema = "key string, ts timestamp, fetched_at timestamp, file_id int, line_no int"
    table = store.table("rows", ["key", "ts"], by_time="ts")
    order_by = ["ts", "fetched_at", "file_id", "line_no"]
    rows = [
        (key, T0 + days * DAY, T0, 1, days)
        for key in ("a", "b", None)
        for days in (0, 1, 35, 70)
    ]
    writes = [
        lambda: table.replace(
            make_dataframe(spark, schema, [*rows, ("untimed", None, T0, 1, 1)])
        ),
        lambda: table.upsert(
            make_dataframe(
                spark,
                schema,
                [("a", T0 + 35 * DAY, T0 + DAY, 2, 1), ("c", T0 - DAY, T0, 2, 2)],
            )
        ),
        lambda: table.delete_where((F.col("ts") > T0 + 60 * DAY) | F.isnull("ts")),
    ]
    for write in writes:
        files_before = list_data_files(table)
        write()
        with unreadable(files_before & list_data_files(table)):
            for publish in (steps.publish_latest, steps.publish_coverage):
                publish(store, "rows", table, ["key"], "ts")
        assert_rows_equal(
            stored("rows_latest"),
            collect_tuples(latest_per_key(table.read(), ["key"], order_by)),
        )
        assert_rows_equal(
            stored("rows_coverage"),
            collect_tuples(coverage_summary(table.read(), ["key"])),
        )

    with unreadable(
        path
        for path in list_data_files(table)
        if path.parent.name < "part_month=202402"
    ):
        assert steps.resume_from(table, 2 * DAY) == T0 + 33 * DAY


def test_incremental_load_parses_only_packages_with_rows_after_watermark(
    spark, tmp_path, warehouse, parsed_files
):
    header = "DateTime(UTC)\tResolutionCode\tAreaDisplayName\tAreaTypeCode\tTotalLoad[MW]\tUpdateTime(UTC)"
    texts = [
        lines(header, f"2024-10-0{day}\tPT60M\tAA\tBZN\t{day}\t2024-10-1{day}")
        for day in (1, 2, 3)
    ]
    files = landed(
        load_package=[
            make_landed_file("notes.txt", "x"),
            *(make_landed_file("a.csv", text) for text in (b"", *texts)),
        ]
    )
    for run, (file_count, expected_loads) in enumerate(
        [(4, [1, 2]), (4, []), (5, [3])]
    ):
        source_dir = write_tables(tmp_path / str(run), landed_files=files[:file_count])
        assert_rows_equal(
            bulk.bulk_incremental_load(spark, source_dir, warehouse).select("load_mw"),
            zip(expected_loads),
        )

    # Deleting rows moves the watermark back, so the packages after it are reprocessed.
    Warehouse(spark, warehouse).table(
        "actual_load", by_time="ts", period="day"
    ).delete_where(F.col("load_mw") > 1)
    assert_rows_equal(
        bulk.bulk_incremental_load(spark, source_dir, warehouse).select("load_mw"),
        [(2,), (3,)],
    )
    assert parsed_files == [[2, 3, 4], [], [5], [4, 5]]


@pytest.mark.parametrize(
    ("job", "feed", "emptied"),
    [
        (exchange.futures_results_ingest, "futures_results", "# no records"),
        (
            market_apis.market_api_ingest,
            "market_api",
            {"dataset": "main_price", "columns": []},
        ),
        (registers.unit_registry_ingest, "unit_registry", "<Units/>"),
    ],
)
def test_processed_files_are_skipped_but_their_rows_are_returned(
    spark, tmp_path, warehouse, parsed_files, job, feed, emptied
):
    files = landed(
        **{
            feed: [
                *FEEDS[feed],
                make_landed_file(FEEDS[feed][0]["file_name"], emptied, "AA"),
            ]
        }
    )
    for file_count in (len(files) - 1, len(files)):
        source_dir = write_tables(
            tmp_path / str(file_count), landed_files=files[:file_count]
        )
        assert_rows_equal(
            job(spark, source_dir, warehouse), getattr(feeds, job.__name__)(source_dir)
        )
    assert parsed_files[1] == [len(files)]


def test_solar_refresh_resumes_after_last_loaded_day_per_park(
    spark, tmp_path, warehouse, stored, parsed_files
):
    def make_export(park: str, day: str, *csv_lines: str) -> dict:
        text = lines("Made-up portal", "", 'a stray " quote', "MW", *csv_lines).replace(
            "@", ".".join(day.split("-")[::-1])
        )
        return make_landed_file(
            f"{park}_{day}.csv",
            text.encode("latin-1") if csv_lines else ERROR_PAGE,
            park,
            day,
        )

    files = [
        make_export("north", "2022-11-01", "Time,A,B", "@ 10:00:00,1,1"),
        make_export(
            "north", "2024-10-30", 'Time,"Süd, 1",B', '@ 10:00:00,"1,5",', "noon,9,9"
        ),
        make_export("south", "2024-10-31", "Time,C", "@ 10:00:00,2", "@ 10:15:00,3"),
        make_export("north", "2024-11-01", "Time,B,D", "@ 00:00:00,4"),
        make_export("north", "2024-10-31", "Time,B", "@ 10:00:00,5"),
        make_export("south", "2024-10-30", "Time,C,E", "@ 10:00:00,6,6"),
        make_export("south", "2024-11-01"),
    ]
    for run, (file_count, run_day) in enumerate(
        [(4, date(2024, 11, 1)), (7, date(2024, 11, 2)), (7, date(2024, 11, 2))]
    ):
        source_dir = write_tables(
            tmp_path / str(run), landed_files=landed(solar_parks=files[:file_count])
        )
        readings = solar.solar_park_refresh(
            spark, source_dir, warehouse, run_day=run_day
        )
    expected = [
        ("north", "Süd, 1", utc("2024-10-30 10:00"), 1.5, 1),
        ("north", "B", utc("2024-10-30 10:00"), None, 1),
        ("south", "C", utc("2024-10-31 10:00"), 2, 1),
        ("south", "C", utc("2024-10-31 10:15"), 3, 1),
        ("north", "B", utc("2024-11-01"), 4, 2),
        ("north", "D", utc("2024-11-01"), None, 2),
    ]
    assert_rows_equal(
        readings.select("park", "plant", "ts", "value", F.day("run_day")), expected
    )
    assert parsed_files == [[2, 3], [4, 5, 7], [7]]
    expected_problems = [
        (2, 2, "missing or unreadable ts"),
        (5, None, "fewer than 2 plant cells"),
        (7, None, "HTML error page"),
    ]
    assert_rows_equal(
        stored("problems/solar_parks").select("file_id", "line_no", "problem"),
        expected_problems,
    )
