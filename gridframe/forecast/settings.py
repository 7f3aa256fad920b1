"""Configuration for the price models."""

from dataclasses import dataclass
from datetime import date, datetime

from gridframe.functions.market import SLOT
from gridframe.functions.times import DAY, day_start

SLOTS_PER_DAY = DAY // SLOT

# Extra history before the training window, needed for the weekly lag and for backtests of recent days.
WARMUP_DAYS = 14


@dataclass(frozen=True)
class ForecastSettings:
    """Model training settings.

    Attributes:
        train_days: Length of the training window, in 24-hour days before the start of the target day.
        penalty: L2 regularization strength of the ridge model.
        min_train_rows: Minimum number of slots with a price in the training window for an area to get a forecast.
        quantile_percents: Quantiles to publish with the point forecast, in percent.
        min_slot_days: Minimum days with a price per local time slot for the sparse model, which has one sample per
            slot and day. An area falls back to ridge if any slot has fewer days than this, or than `train_days`.
        fresh_rows_per_day: Number of prices per day that counts as full API coverage; 24 for an hourly market.
    """

    train_days: int = 56
    penalty: float = 25.0
    min_train_rows: int = 7 * SLOTS_PER_DAY
    quantile_percents: tuple[int, ...] = (10, 25, 50, 75, 90)
    min_slot_days: int = 14
    fresh_rows_per_day: int = SLOTS_PER_DAY

    def __post_init__(self):
        if self.train_days < 1 or self.penalty < 0 or self.min_train_rows < 2:
            raise ValueError(
                "train_days must be at least 1, min_train_rows at least 2, and the penalty not negative"
            )
        if self.min_slot_days < 1 or self.fresh_rows_per_day < 1:
            raise ValueError("min_slot_days and fresh_rows_per_day must be at least 1")

    @property
    def quantiles(self) -> dict[str, int]:
        """Mapping from quantile column name to percentile."""
        return {f"q{percent}": percent for percent in self.quantile_percents}

    def history(
        self, target_day: date, warmup_days: int = WARMUP_DAYS
    ) -> tuple[datetime, datetime]:
        """Return the half-open time range of inputs needed to forecast a market day, including the day itself."""
        return day_start(target_day) - (self.train_days + warmup_days) * DAY, day_start(
            target_day + DAY
        )
