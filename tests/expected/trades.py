"""Reference implementation of intraday premiums, computed from individual trades."""

from datetime import timedelta

from gridframe.sources.tables import SERIES_KEYS
from tests.expected import feeds
from tests.expected.files import BERLIN
from tests.expected.series import current
from tests.expected.stats import group_by, mean
from tests.support import read_table

HOUR = timedelta(hours=1)
PERIODS = {"PT15M": HOUR / 4, "PT30M": HOUR / 2}


def _volume_and_weighted_mean(
    pairs: list[tuple[float, float]],
) -> tuple[float, float | None]:
    volume = sum(weight for weight, _ in pairs)
    return volume, (
        sum(weight * value for weight, value in pairs) / volume if pairs else None
    )


def intraday_trade_premium(folder):
    rows = current(read_table(folder, "area_prices"), SERIES_KEYS["area_prices"])
    main_auction_rows = [
        row
        for row in rows
        if row["sequence"] == "1" or not (row["sequence"] or "").strip(" ")
    ]
    prices = group_by(main_auction_rows, lambda row: (row["area"], row["area_type"]))
    trades = {}
    for trade_id, _, _, start, _, executed_at, area, price, volume, *_ in sorted(
        feeds.exchange_trades_ingest(folder)
    ):
        if price is not None and (volume or 0) > 0 and (trade_id, area) not in trades:
            periods = [
                (row["ts"], PERIODS.get(row["resolution"], HOUR), row["price"])
                for row in prices[area, "BZN"]
            ]
            day_ahead = mean(
                value for ts, duration, value in periods if ts <= start < ts + duration
            )
            key = area, start.astimezone(BERLIN).date(), (start - executed_at) // HOUR
            trades[trade_id, area] = key, volume, price, day_ahead
    return [
        (
            *key,
            len(group),
            *_volume_and_weighted_mean(
                [(volume, price) for _, volume, price, _ in group]
            ),
            *_volume_and_weighted_mean(
                [
                    (volume, price - day_ahead)
                    for _, volume, price, day_ahead in group
                    if day_ahead is not None
                ]
            ),
        )
        for key, group in group_by(trades.values(), lambda trade: trade[0]).items()
    ]
