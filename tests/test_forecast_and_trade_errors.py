"""Tests for load forecast error metrics and intraday trade premiums."""

from datetime import date

from gridframe.functions.times import HOUR, MINUTE
from gridframe.plans.markets.prices import intraday_trade_premium
from gridframe.plans.markets.system import load_forecast_accuracy
from tests.expected import trades
from tests.samples.landed import TRADE_HEADER, archive, make_landed_file, landed, lines
from tests.support import assert_rows_equal, utc, write_tables

# T0 is the last hour of the 25-hour market day on which DST ends.
T0 = utc("2024-10-27 22:00")
LONG_DAY = date(2024, 10, 27)
NEXT_DAY = date(2024, 10, 28)


def test_load_forecast_accuracy_uses_exactly_matched_latest_revisions(spark, tmp_path):
    pairs_by_hour = {
        -24: (110.0, 100.0),
        0: (-30.0, 0.0),
        1: (5.0, 0.0),
        2: (7.0, None),
        3: (float("nan"), 7.0),
    }
    rows = [
        (T0 + hours * HOUR, "PT60M", feed, "AA", "BZN", value, T0)
        for hours, pair in pairs_by_hour.items()
        for feed, value in zip(("day_ahead", "actual"), pair)
    ]
    rows.append((T0, "PT60M", "actual", "AA", "BZN", 999.0, None))
    rows.append((T0 + 2 * HOUR, "PT15M", "actual", "AA", "BZN", 1.0, T0))
    folder = write_tables(
        tmp_path, area_load=[(line_id, *row) for line_id, row in enumerate(rows)]
    )
    expected = [
        (LONG_DAY, 2, 20, 500**0.5, -10, 10),
        (NEXT_DAY, 1, 5, 5, 5, None),
        (None, 3, 15, (1025 / 3) ** 0.5, -5, 10),
    ]
    assert_rows_equal(
        load_forecast_accuracy(spark, folder),
        [("PT60M", "AA", "BZN", *row) for row in expected],
    )


def test_premium_deduplicates_trades_and_averages_periods_covering_delivery(
    spark, tmp_path
):
    def make_trade_line(
        trade_id: int,
        side: str,
        offset_minutes: int,
        lead_minutes: int,
        area: str,
        price: str,
        volume: float,
    ) -> str:
        start = T0 + offset_minutes * MINUTE
        timestamps = ",".join(
            ts.isoformat()
            for ts in (start, start + HOUR, start - lead_minutes * MINUTE)
        )
        return f"{trade_id},{side},Quarter,{timestamps},{area},{price},EUR,{volume},1"

    trade_lines = [
        make_trade_line(1, "BUY", 15, 119, "AA", "50", 1),
        make_trade_line(1, "SELL", 15, 119, "AA", "99", 1),
        make_trade_line(2, "BUY", 30, 60, "AA", "", 3),
        make_trade_line(2, "SELL", 30, 60, "AA", "10", 3),
        make_trade_line(3, "BUY", 60, -1, "AA", "7", 2),
        make_trade_line(3, "SELL", 60, -1, "", "7", 2),
        make_trade_line(4, "BUY", 15, 60, "AA", "1", 0),
    ]
    periods = [
        (0, "PT60M", " ", 20.0),
        (15, "PT15M", "1", 40.0),
        (0, "PT30M", None, None),
        (0, "PT60M", "2", 999.0),
    ]
    prices = [
        (
            line_id,
            T0 + offset_minutes * MINUTE,
            resolution,
            "AA",
            "BZN",
            "",
            sequence,
            "EUR",
            price,
            T0,
        )
        for line_id, (offset_minutes, resolution, sequence, price) in enumerate(periods)
    ]
    files = landed(
        exchange_trades=[
            make_landed_file("a.zip", archive(a_csv=lines(TRADE_HEADER, *trade_lines)))
        ]
    )
    expected = [("AA", LONG_DAY, 1, 2, 4, 20, 4, -2.5)]
    expected += [(area, NEXT_DAY, -1, 1, 2, 7, 0, None) for area in ("AA", None)]
    assert_rows_equal(
        intraday_trade_premium(
            spark, write_tables(tmp_path, landed_files=files, area_prices=prices)
        ),
        expected,
    )


def test_premiums_match_per_trade_reference_on_full_tables(spark, tables):
    expected = trades.intraday_trade_premium(tables)
    assert any(row[-1] is not None for row in expected)
    assert_rows_equal(intraday_trade_premium(spark, tables), expected)
