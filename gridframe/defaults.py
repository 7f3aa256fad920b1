"""Defaults shared by all jobs."""

from datetime import UTC, datetime

# Jobs never read the system clock, which keeps runs reproducible. Scheduled runs pass their own `as_of`.
AS_OF = datetime(2024, 11, 4, 12, tzinfo=UTC)

# The time zone that defines market day boundaries.
MARKET_TIMEZONE = "Europe/Berlin"
