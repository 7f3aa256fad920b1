"""Tests for refreshing the market tables in a warehouse and running reports on them."""

from gridframe.functions.times import DAY, HOUR
from gridframe.plans.ingest.deliveries import market_tables_refresh
from gridframe.plans.markets.prices import negative_price_summary
from gridframe.plans.markets.tables import STORED_TABLES_SETTING, Market
from gridframe.sources.tables import SERIES_KEYS
from tests.support import assert_rows_equal, setting, collect_tuples, utc, write_tables

T0 = utc("2024-11-03T10:00")


def price(line_id, ts, value, updated_at):
    return (
        line_id,
        ts,
        "PT15M",
        "AA",
        "BZN",
        "Day-ahead",
        None,
        "EUR",
        value,
        updated_at,
    )


def test_reports_after_out_of_order_loads_match_full_load(spark, tmp_path, warehouse):
    first_batch = [
        price(1, T0, -5.0, T0),
        price(2, T0 + HOUR, 7.0, T0 - DAY),
        price(3, None, -1.0, T0),
    ]
    second_batch = [price(4, T0, 9.0, T0 - DAY), price(5, T0 + HOUR, -2.0, T0)]

    def write_batch(name, prices):
        (tmp_path / name).mkdir()
        return write_tables(
            tmp_path / name,
            **{table: [] for table in SERIES_KEYS} | {"area_prices": prices}
        )

    market_tables_refresh(spark, write_batch("first", first_batch), warehouse)
    latest_folder = write_batch("second", second_batch)
    assert_rows_equal(
        market_tables_refresh(spark, latest_folder, warehouse),
        [("area_prices", 2, T0, T0 + HOUR, T0)],
    )

    expected = collect_tuples(
        negative_price_summary(spark, write_batch("all", first_batch + second_batch))
    )
    assert expected
    with setting(spark, STORED_TABLES_SETTING, warehouse):
        assert_rows_equal(
            Market(spark, latest_folder).price_rows().select("ts", "price"),
            [(T0, -5.0), (T0 + HOUR, -2.0)],
        )
        assert_rows_equal(Market(spark, latest_folder).generation(), [])
        assert_rows_equal(negative_price_summary(spark, latest_folder), expected)
