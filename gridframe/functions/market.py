"""Power market constants and column expressions for technologies, auctions and area types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName
from gridframe.functions.text import first_non_empty, trimmed
from gridframe.functions.times import HOUR, QUARTER_HOUR

SOLAR = "Solar"
WIND_ONSHORE = "Wind Onshore"
WIND_OFFSHORE = "Wind Offshore"
PUMPED_STORAGE = "Hydro Pumped Storage"
RUN_OF_RIVER = "Hydro Run-of-river and poundage"
RESERVOIR = "Hydro Water Reservoir"

WIND = (WIND_ONSHORE, WIND_OFFSHORE)
RENEWABLES = (SOLAR, *WIND)
HYDRO = (PUMPED_STORAGE, RUN_OF_RIVER, RESERVOIR)

# Bidding zone, control area and country, in order of preference for market analysis.
AREA_TYPES = ("BZN", "CTA", "CTY")

SLOT = QUARTER_HOUR
SLOT_HOURS = SLOT / HOUR


def is_technology(*names: str) -> Column:
    """Return true for rows matching any of the given technologies."""
    return F.col("technology").isin(*names)


def is_battery() -> Column:
    """Return true if the technology name contains "battery", since naming varies between operators."""
    return F.lower("technology").contains("battery")


def is_storage() -> Column:
    """Return true for pumped hydro and batteries."""
    return is_technology(PUMPED_STORAGE) | is_battery()


def is_bidding_zone() -> Column:
    """Return true for bidding zone rows, excluding combined area types."""
    return F.col("area_type") == "BZN"


def is_main_auction() -> Column:
    """Return true for main day-ahead auction prices, whose sequence is 1, blank or null."""
    return (
        F.isnull("sequence") | (F.trim("sequence") == "") | (F.col("sequence") == "1")
    )


def is_early_auction() -> Column:
    """Return true for prices from the auction that closes before the main auction."""
    return F.col("sequence") == "2"


def price_product() -> Column:
    """Derive a price row's product from its sequence, falling back to its contract."""
    contract = trimmed("contract")
    return (
        F.when(is_main_auction(), "main_auction")
        .when(is_early_auction(), "early_auction")
        .when(F.col("sequence") == "3", F.concat_ws(":", F.lit("intraday"), contract))
        .otherwise(F.coalesce(contract, F.concat(F.lit("sequence:"), "sequence")))
    )


def resolution_hours() -> Column:
    """Convert the resolution code to hours, defaulting to 1 for anything other than `PT15M` or `PT30M`."""
    resolution = F.col("resolution")
    return (
        F.when(resolution == "PT15M", 0.25)
        .when(resolution == "PT30M", 0.5)
        .otherwise(1.0)
    )


def area_type_rank() -> Column:
    """Rank an area type, or a combination such as `BZN/CTA`, by preference; lower is better."""
    ranks = [
        F.when(F.col("area_type").contains(name), rank)
        for rank, name in enumerate(AREA_TYPES)
    ]
    return F.coalesce(*ranks, F.lit(len(AREA_TYPES)))


def market_code_to_area(market_code: ColumnOrName) -> Column:
    """Convert an API market code to an area label, e.g. `DE_LU` to `DE-LU`."""
    return F.translate(market_code, "_", "-")


def country_in_label(area: ColumnOrName) -> Column:
    """Extract the country code from an area label like `CC`, `CC-...` or `CC(...`, or else from a `(CC)` suffix."""
    return first_non_empty(
        F.regexp_extract(area, r"^([A-Z]{2})(?:[-(]|\z)", 1),
        F.regexp_extract(area, r"\(([A-Z]{2})\)\z", 1),
    )


def slot_hours(condition: Column | None = None) -> Column:
    """Aggregate a group's 15-minute slots into total hours, optionally filtered by `condition`."""
    return (F.count("*") if condition is None else F.count_if(condition)) * SLOT_HOURS
