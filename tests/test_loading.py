"""Test the side outputs of ingestion jobs and their incremental behavior across runs."""

import json
from datetime import date

import pytest

from gridframe.operators import reshape
from gridframe.plans.ingest import (
    balancing,
    bulk,
    climate,
    deliveries,
    demand,
    exchange,
    gas,
    market_apis,
    registers,
    statistics,
)
from gridframe.plans.operations.catalog import download_coverage
from gridframe.plans.operations.export import series_export
from gridframe.plans.registry import entry_points
from gridframe.sources.delimited import Field, read_delimited
from gridframe.sources.landed import (
    filter_valid_lines,
    read_folder_as_landed,
    recent_packages,
    with_period_from_file_name,
)
from gridframe.sources.warehouse import read_table
from tests.expected import feeds
from tests.samples.landed import (
    ERROR_PAGE,
    FEEDS,
    REGIONS,
    TRADE_HEADER,
    archive,
    make_corrupt_copies,
    make_landed_file,
    flow,
    landed,
    lines,
    shard,
    make_trade_line,
)
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    records,
    collect_tuples,
    utc,
    write_tables,
)

PACKAGE_HEADER = "DateTime(UTC)\tResolutionCode\tAreaDisplayName\tAreaTypeCode\tTotalLoad[MW]\tUpdateTime(UTC)"


def _make_package_file(name: str, *rows: tuple[str, str, str]) -> dict:
    return make_landed_file(
        name,
        lines(
            PACKAGE_HEADER,
            *(
                f"{ts}\tPT60M\tAA\tBZN\t{load}\t{updated_at}"
                for ts, load, updated_at in rows
            ),
        ),
    )


@pytest.fixture
def load_history(deliver) -> str:
    history = [
        (1, utc("2024-10-01"), "PT60M", "actual", "AA", "BZN", 1.0, utc("2024-10-05"))
    ]
    packages = [
        _make_package_file(
            "2024_10_load.csv",
            ("2024-10-01", "n/e", "2024-10-02"),
            ("2024-10-02", "3", "2024-10-09"),
            ("n/e", "4", "2024-10-09"),
        ),
        _make_package_file(
            "2024_08_load.CSV",
            ("2024-08-01", "5", "2024-10-06"),
            ("2024-08-02", "6", "2024-10-05"),
        ),
        _make_package_file("2024_10_load.txt", ("2024-10-03", "7", "2024-10-09")),
        make_landed_file("2024_11_load.csv", b""),
    ]
    return deliver({"area_load": history}, load_package=packages)


def test_package_refresh_overwrites_even_with_older_rows_and_nulls(
    spark, load_history, warehouse, stored
):
    for _ in range(2):
        result_df = bulk.bulk_package_refresh(spark, load_history, warehouse)
        assert_rows_equal(
            result_df.select("ts", "load_mw", "file_id"),
            [(utc("2024-10-01"), None, 100), (utc("2024-10-02"), 3.0, 100)],
        )
        errors_df = stored("problems/load_package").select(
            "file_id", "line_no", "problem"
        )
        assert_rows_equal(
            errors_df, [(100, 3, "missing or unreadable ts"), (103, None, "empty file")]
        )


def test_incremental_load_detects_changes_after_backfill(
    spark, load_history, warehouse, stored
):
    backfilled_df = bulk.bulk_backfill(spark, load_history, warehouse)
    changes_df = bulk.bulk_incremental_load(spark, load_history, warehouse)
    assert_rows_equal(
        backfilled_df.select("load_mw", "replaced"), [(None, True), (6.0, False)]
    )
    assert_rows_equal(
        changes_df.select("load_mw", "action"), [(3.0, "insert"), (5.0, "upsert")]
    )
    assert bulk.bulk_incremental_load(spark, load_history, warehouse).count() == 0
    assert stored("actual_load").count() == 4


def test_bulk_loads_create_table_without_history(spark, deliver):
    input_dir = deliver(
        load_package=[
            _make_package_file("2024_10_load.csv", ("2024-10-02", "42", "2024-10-09"))
        ]
    )
    assert collect_tuples(
        bulk.bulk_backfill(spark, input_dir).select("load_mw", "replaced")
    ) == [(42.0, False)]
    assert collect_tuples(
        bulk.bulk_incremental_load(spark, input_dir).select("action")
    ) == [("insert",)]


@pytest.mark.parametrize(("months", "dated"), [(1, 1), (3, 3), (5, 5), (6, 6)])
def test_package_lookback_counts_months_in_market_timezone(spark, months, dated):
    file_names = [
        "snapshot.csv",
        "2026_05_a",
        "20260430_a",
        "2026_03_a",
        "2026_02_a",
        "2026_a",
        "2025_12_a",
        "2025_a",
    ]
    recent_df = recent_packages(
        make_dataframe(spark, "file_name string", [(name,) for name in file_names]),
        utc("2026-04-30 22:30"),
        months,
    )
    assert_rows_equal(recent_df, [(name,) for name in file_names[: dated + 1]])


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (bulk.bulk_package_refresh, {"months": 0}),
        (bulk.bulk_feed_refresh, {"months": 0}),
        (bulk.bulk_feed_refresh, {"feeds": ["gossip"]}),
        (exchange.exchange_refresh, {"datasets": ["gossip"]}),
        (bulk.bulk_backfill, {"first_period": date(2025, 1, 1)}),
        (market_apis.market_api_ingest, {"datasets": ["main_price", "gossip"]}),
        (registers.map_features_ingest, {"box": (1, 2, 3)}),
        (registers.map_features_ingest, {"box": (1, 2, 3, "east")}),
        (statistics.annual_capacity_ingest, {"first_year": 2030}),
    ],
)
def test_invalid_arguments_raise_value_error(spark, deliver, job, options):
    with pytest.raises(ValueError):
        job(spark, deliver(), **options)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (balancing.balancing_values_ingest, "balancing"),
        (balancing.reserve_tender_ingest, "reserve_tenders"),
        (demand.load_profile_ingest, "load_profiles"),
        (demand.smart_meter_ingest, "smart_meters"),
        (gas.gas_flow_ingest, "gas_flows"),
        (gas.gas_report_ingest, "gas_reports"),
        (gas.gas_storage_ingest, "gas_storage"),
        (market_apis.chart_series_ingest, "chart_series"),
        (market_apis.market_api_ingest, "market_api"),
        (statistics.agency_statistics_ingest, "agency_statistics"),
    ],
)
def test_incremental_load_matches_full_load(spark, tmp_path, warehouse, job, feed):
    files = landed(**{feed: FEEDS[feed]})
    job(spark, write_tables(tmp_path / "first", landed_files=files[:1]), warehouse)
    result_df = job(
        spark, write_tables(tmp_path / "rest", landed_files=files[1:]), warehouse
    )
    assert_rows_equal(
        result_df,
        getattr(feeds, job.__name__)(
            write_tables(tmp_path / "all", landed_files=files)
        ),
    )


def test_trade_ingest_resumes_two_weeks_before_latest_delivery(
    spark, deliver, warehouse
):
    delivery_starts = ["2024-10-01T09:59", "2024-10-01T10:00", "2024-10-15T10:00"]
    for price in "12":
        member = lines(
            TRADE_HEADER,
            *(
                make_trade_line(str(trade_id), start, price)
                for trade_id, start in enumerate(delivery_starts)
            ),
        )
        trades_df = exchange.exchange_trades_ingest(
            spark,
            deliver(exchange_trades=[make_landed_file("a.zip", archive(a_csv=member))]),
            warehouse,
        )
    assert_rows_equal(
        trades_df.select("trade_id", "price"), [("0", 1), ("1", 2), ("2", 2)]
    )


def test_gas_flow_ingest_resumes_one_day_before_latest_day(spark, deliver, warehouse):
    for value in (1, 2):
        payload = {
            "operationaldatas": [
                flow(0, value, day=f"2024-11-0{day}") for day in (1, 2, 3)
            ]
        }
        flows_df = gas.gas_flow_ingest(
            spark,
            deliver(
                gas_flows=[
                    make_landed_file("a.json", payload, "f", "2024-11-01", "2024-11-04")
                ]
            ),
            warehouse,
        )
    assert [row["value"] for row in records(flows_df.orderBy("period_from"))] == [
        1,
        2,
        2,
    ]


def test_balancing_ingest_writes_raw_latest_coverage_and_error_tables(
    spark, deliver, warehouse, stored
):
    last_file = FEEDS["balancing"][-1]
    balancing.balancing_values_ingest(
        spark,
        deliver(balancing=[*FEEDS["balancing"], *make_corrupt_copies(last_file)]),
        warehouse,
    )
    raw_rows = records(stored("balancing_raw").orderBy("file_id", "line_no"))
    assert (
        len(raw_rows) == 11
        and json.loads(raw_rows[0]["payload_json"])["Nord (Positiv)"] == "1.234,5"
    )
    latest_df = (
        stored("balancing_latest")
        .where("zone = 'Nord'")
        .select("endpoint", "direction", "value")
    )
    assert_rows_equal(latest_df, [("x", "positive", 2.0), (None, "positive", 10.0)])
    assert_rows_equal(
        stored("balancing_coverage").select("endpoint", "row_count"),
        [("x", 9), (None, 1)],
    )
    assert (
        stored("balancing_values").where("record_key RLIKE '^[0-9a-f]{64}$'").count()
        == 10
    )
    assert_rows_equal(
        stored("problems/balancing").select("problem"),
        [("empty file",), ("empty file",), ("HTML error page",)],
    )


SIDE_TABLES = {
    "agency_statistics_ingest": {
        "agency_raw": ("line_no", [1, 1, 2, 3, 4]),
        "agency_latest": ("value", [12345678.5, 1234, 0.5, -1]),
    },
    "capacity_factor_ingest": {"capacity_factors/wind_onshore": ("factor", [0.4])},
    "climate_means_ingest": {"climate_coverage": ("last_ts", [date(2023, 2, 1)] * 3)},
    "gas_flow_ingest": {
        "gas_flows/allocation": ("value", [9]),
        "gas_flows/other": ("value", [11]),
    },
    "gas_report_ingest": {
        "gas_report_raw": ("line_no", [1, 2, 3]),
        "gas_report_latest": ("value", [1.5, 1000.5]),
    },
    "grid_topology_regions": {
        "grid_nodes": ("region", ["A0", *[None] * 4]),
        "grid_links": ("to_region", ["A0"]),
    },
    "hydro_plants_ingest": {"hydro_plants_raw": ("year", [1799, 1800, 2024, 2025])},
    "map_features_ingest": {"power_feature_counts": ("features", [1, 2])},
    "market_api_ingest": {"api_load_forecasts": ("value", [1e7])},
    "reserve_tender_ingest": {"reserve_tender_raw": ("line_no", [1, 1, 2, 3, 4, 5])},
    "weather_api_ingest": {"weather_api_coverage": ("row_count", [3, 1, 1])},
}


@pytest.mark.parametrize("name", SIDE_TABLES)
def test_job_writes_side_tables(spark, deliver, warehouse, stored, name):
    entry_points()[name](spark, deliver({"map_regions": REGIONS}, **FEEDS), warehouse)
    for table, (column, values) in SIDE_TABLES[name].items():
        assert_rows_equal(stored(table).select(column), [(value,) for value in values])


def test_unit_registry_evolves_schema_and_reports_duplicate_keys(
    spark, deliver, warehouse, stored
):
    registers.unit_registry_ingest(
        spark,
        deliver(unit_registry=[make_landed_file("Solar_1.xml", shard("<Id>1</Id>"))]),
        warehouse,
    )
    new_files = [
        make_landed_file("Solar_2.xml", shard(*["<Id>2</Id><Tilt>030</Tilt>"] * 2)),
        make_landed_file("../up_1.xml", shard("<Id>3</Id>")),
    ]
    registers.unit_registry_ingest(spark, deliver(unit_registry=new_files), warehouse)
    assert_rows_equal(
        stored("unit_registry/t_Solar").select("Id", "Tilt"),
        [("1", None), ("2", "030"), ("2", "030")],
    )
    assert stored("unit_registry/t__2e__2e__2f_up").count() == 1
    assert_rows_equal(stored("unit_registry_repeated_keys"), [("Solar", "2", 2)])


def test_futures_tables_have_the_union_of_all_fields(spark, deliver, warehouse, stored):
    exchange.futures_results_ingest(
        spark, deliver(futures_results=FEEDS["futures_results"]), warehouse
    )
    prices_df = stored("futures/pr").select("Product", "Price", "Strike", "Underlying")
    assert_rows_equal(
        prices_df,
        [
            (None, "1,5", "50", None),
            *[("F1", "-1,5", None, None)] * 2,
            ("F2", None, None, None),
        ],
    )
    errors_df = stored("problems/futures_results").select("line_no", "problem")
    assert_rows_equal(
        errors_df, [(8, "wrong number of fields"), (9, "no header for the record type")]
    )


def test_rejected_files_and_unknown_cards_are_reported(
    spark, deliver, warehouse, stored
):
    input_dir = deliver(
        climate_means=FEEDS["climate_means"],
        parking_tickets=FEEDS["parking_tickets"][:1],
    )
    climate.climate_means_ingest(spark, input_dir, warehouse)
    demand.parking_sessions_ingest(spark, input_dir, warehouse)
    assert_rows_equal(
        stored("problems/climate_means")
        .where("line_no IS NULL")
        .select("file_name", "problem"),
        [("b.txt", "no column Jahr")],
    )
    assert_rows_equal(
        stored("problems/parking_tickets").select("problem"),
        [("unknown card Gast, Tarif 2",)],
    )


def test_prediction_history_has_no_duplicates_after_rerun(spark, deliver, warehouse):
    input_dir = deliver(price_horizons=FEEDS["price_horizons"])
    for _ in range(2):
        assert (
            market_apis.price_horizon_ingest(spark, input_dir, warehouse).count() == 2
        )
    assert (
        spark.read.csv(f"{warehouse}/price_horizon_history", header=True).count() == 3
    )


def test_new_technology_adds_column(spark, deliver, warehouse, stored):
    for day, technology in (("2024-10-01", "Wind Onshore"), ("2024-11-01", "Area")):
        row = (1, utc(day), "PT60M", "AA", "BZN", technology, None, 2.0, None)
        deliveries.net_generation_load(
            spark, deliver({"area_generation": [row]}), warehouse
        )
    assert_rows_equal(
        stored("net_generation").select("area", "wind_onshore_mw", "area_mw"),
        [("AA", -2, None), ("AA", None, -2)],
    )


def test_plant_registry_is_conformed_to_schema(spark, tmp_path):
    plants_df = make_dataframe(
        spark,
        "line_id int, source_id string, lat string, lon double",
        [(1, "01", "x", 1.0), (2, "01", "2", 3.0)],
    )
    plants_df.write.parquet(str(tmp_path / "power_plants.parquet"))
    assert_rows_equal(
        deliveries.plant_registry_load(spark, str(tmp_path)),
        [("01", *[None] * 5, 2.0, 3.0, None, None)],
    )


def test_export_round_trips_and_never_overwrites(spark, deliver, tmp_path):
    areas = [' Süd, "neu" ', "", "line\nbreak", "back\\slash"]
    rows = [
        (
            n,
            utc("2024-10-27 00:30:00.000001"),
            "PT15M",
            area,
            "BZN",
            "Solar",
            n / 3,
            None,
            None,
        )
        for n, area in enumerate(areas)
    ]
    input_dir = deliver({"area_generation": rows})
    output_dir = str(tmp_path / "export")
    assert_rows_equal(
        series_export(spark, input_dir, output_dir),
        [row[1:7] for row in rows],
        tolerance=0,
    )
    with pytest.raises(Exception, match="already exists"):
        series_export(spark, input_dir, output_dir)


def test_plain_files_can_be_read_as_landed_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("Y\n3\n")
    parsed_df = read_delimited(
        read_folder_as_landed(spark, str(tmp_path), "plain"),
        {"x": Field("x"), "y": Field("y")},
    )
    assert_rows_equal(
        filter_valid_lines(parsed_df).select("file_id", "file_name", "x", "y"),
        [(1, "a.csv", "1", "2"), (2, "b.csv", None, "3")],
    )


def test_error_page_with_long_leading_comment_does_not_delete_rows(spark, deliver):
    files = [
        make_landed_file(
            "a.csv", lines("Netz_Nr;Betreiber;Arbeitspreis", "1;Nord;2,5")
        ),
        make_landed_file("a.csv", ERROR_PAGE),
    ]
    assert_rows_equal(
        registers.grid_tariff_ingest(spark, deliver(grid_tariffs=files)).select(
            "operator"
        ),
        [("Nord",)],
    )


def test_numbers_with_long_exponents_are_parsed_as_measures(spark, deliver):
    payload = {
        "response": {
            "data": [{"period": "2024-10", "b": 1e-120, "c": "1.5E+003", "d": "1e999"}]
        }
    }
    values_df = statistics.agency_statistics_ingest(
        spark, deliver(agency_statistics=[make_landed_file("a.json", payload, "x")])
    )
    assert_rows_equal(
        values_df.select("measure", "value", "dimension"),
        [("b", 1e-120, "d=1e999"), ("c", 1500, "d=1e999")],
        0,
    )


def test_load_preserves_fields_beyond_column_limit(
    spark, deliver, warehouse, stored, monkeypatch
):
    monkeypatch.setattr(reshape, "MAX_COLUMNS", 2)
    wide_shard = shard("".join(f"<F{n}>{n}</F{n}>" for n in range(10_001)))
    generation = [
        (n, utc("2024-10-01"), "PT60M", "AA", "BZN", f"t{n}", float(n), None, None)
        for n in range(3)
    ]
    files = [
        make_landed_file("Odd_1.xml", wide_shard),
        make_landed_file("Solar_1.xml", shard("<Id>1</Id>")),
    ]
    input_dir = deliver({"area_generation": generation}, unit_registry=files)
    assert (
        registers.unit_registry_ingest(spark, input_dir, warehouse)
        .where("value IS NOT NULL")
        .count()
        == 10_002
    )
    assert_rows_equal(
        stored("unit_registry/t_Odd").selectExpr("F0", "F1", "size(other_fields)"),
        [("0", "1", 9_999)],
    )
    assert stored("unit_registry/t_Solar").columns == ["file_name", "line_no", "Id"]
    for _ in range(2):
        assert deliveries.net_generation_load(spark, input_dir, warehouse).count() == 3
    assert_rows_equal(
        stored("net_generation").select("t0_mw", "t1_mw", "other_fields.net_mw"),
        [(0, 1, [2])],
    )


def test_download_coverage_counts_files_rejected_by_loaders(
    spark, deliver, warehouse, stored
):
    loaders = {
        "smart_meters": (demand.smart_meter_ingest, 4),
        "gas_reports": (gas.gas_report_ingest, 4),
        "chart_series": (market_apis.chart_series_ingest, 4),
        "grid_tariffs": (registers.grid_tariff_ingest, 3),
    }
    input_dir = deliver(
        **{
            feed: [*make_corrupt_copies(FEEDS[feed][-1]), FEEDS[feed][-1]]
            for feed in loaders
        }
    )
    coverage_df = download_coverage(spark, input_dir).select(
        "feed", "files", "failed_downloads"
    )
    assert_rows_equal(
        coverage_df,
        [
            (feed, corrupt_count + 1, corrupt_count)
            for feed, (_, corrupt_count) in loaders.items()
        ],
    )
    for feed, (job, corrupt_count) in loaders.items():
        job(spark, input_dir, warehouse)
        assert (
            stored(f"problems/{feed}").where("line_no IS NULL").count() == corrupt_count
        )


def _make_trades_file(name: str, *trades: str) -> dict:
    return make_landed_file(name, archive(a_csv=lines(TRADE_HEADER, *trades)))


def test_processed_files_are_skipped_unless_earlier_file_arrives_late(
    spark, tmp_path, warehouse, parsed_files
):
    files = landed(
        exchange_trades=[
            _make_trades_file("a.zip", make_trade_line("1", "2024-11-01T10:00", price))
            for price in "1234"
        ]
    )
    for run, file_indices in enumerate([(0, 2), (0, 2), (0, 2, 3), (0, 1, 2, 3)]):
        input_dir = write_tables(
            tmp_path / str(run), landed_files=[files[n] for n in file_indices]
        )
        assert_rows_equal(
            exchange.exchange_trades_ingest(spark, input_dir, warehouse).select(
                "price"
            ),
            [(file_indices[-1] + 1,)],
        )
    assert parsed_files == [[1, 3], [], [4], [2, 3, 4]]


def test_exchange_refresh_skips_closed_periods(spark, deliver, warehouse, parsed_files):
    old_trade = ("1", "2024-10-01T10:00")
    new_trade = ("2", "2024-10-20T22:00")
    batches = [
        [
            _make_trades_file(
                "all.zip",
                make_trade_line(*old_trade, "1"),
                make_trade_line(*new_trade, "1"),
            )
        ],
        [
            _make_trades_file("t_20241005.zip", make_trade_line(*new_trade, "2")),
            _make_trades_file(
                "t_20241006.zip",
                make_trade_line(*old_trade, "3"),
                make_trade_line(*new_trade, "3"),
            ),
        ],
    ]
    for files in batches:
        input_dir = deliver(exchange_trades=files)
        report_df = exchange.exchange_refresh(
            spark, input_dir, warehouse, datasets=["exchange_trades"]
        )
    cutoff_ts = utc("2024-10-06 22:00")
    assert_rows_equal(
        report_df.drop("feed", "period_start", "period_end"),
        [(200, cutoff_ts, False, 0), (201, cutoff_ts, True, 1)],
    )
    assert parsed_files == [[100], [201]]
    assert_rows_equal(
        read_table(spark, f"{warehouse}/exchange_trades").select("trade_id", "price"),
        [("1", 1), ("2", 3)],
    )


def test_period_is_parsed_from_file_name(spark):
    periods = {
        "x120241027_20240101": (utc("2024-10-26 22:00"), utc("2024-10-27 22:00")),
        "2023_x_20240229": (utc("2024-02-28 23:00"), utc("2024-02-29 23:00")),
        "prices_2024.csv": (utc("2023-12-31 23:00"), utc("2024-12-31 23:00")),
        "2024_20240230": (None, None),
        "19991231": (None, None),
    }
    result_df = with_period_from_file_name(
        make_dataframe(spark, "file_name string", [(name,) for name in periods])
    )
    assert_rows_equal(result_df, [(name, *period) for name, period in periods.items()])


def test_parking_ingest_optionally_strips_utc_offsets(spark, deliver):
    ticket = lines(
        "ticket,card,in,out",
        "1,Kurzparker,2024-10-27T02:30:00+02:00,2024-10-27T02:45+01:00",
    )
    input_dir = deliver(parking_tickets=[make_landed_file("site_1.csv", ticket)])
    for strip_offsets, expected in {
        False: (utc("2024-10-27 00:30"), 75),
        True: (utc("2024-10-27 02:30"), 15),
    }.items():
        sessions_df = demand.parking_sessions_ingest(
            spark, input_dir, strip_offsets=strip_offsets
        )
        assert_rows_equal(sessions_df.select("entered_at", "minutes"), [expected])
