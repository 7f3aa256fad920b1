"""Energy-related indices and labels for weather data."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.functions.numbers import clip

WEATHER_MEASURES = (
    "temperature_c",
    "wind_80m_ms",
    "radiation_wm2",
    "precipitation_mm",
    "cloud_cover_pct",
)
WEATHER_INDEX_COLUMNS = (
    "heating_degrees",
    "cooling_degrees",
    "solar_index",
    "wind_index",
    "renewables_index",
    "load_index",
)

HEATING_BASE_TEMP_C = 18
COOLING_BASE_TEMP_C = 22
FULL_SUN_WM2 = 1000
RATED_WIND_MS = 12
ZERO_CELSIUS_K = 273.15

# Labels for the WMO present-weather codes that forecast models emit, formatted as "type, intensity".
WEATHER_CODE_LABELS = {
    0: "No cloud",
    1: "Few clouds",
    2: "Scattered to broken cloud",
    3: "Full cloud cover",
    45: "Fog without rime",
    48: "Fog that deposits rime",
    51: "Drizzle, weak",
    53: "Drizzle, medium",
    55: "Drizzle, strong",
    56: "Drizzle that freezes, weak",
    57: "Drizzle that freezes, medium or strong",
    61: "Steady rain, weak",
    63: "Steady rain, medium",
    65: "Steady rain, strong",
    66: "Rain that freezes, weak",
    67: "Rain that freezes, medium or strong",
    71: "Steady snowfall, weak",
    73: "Steady snowfall, medium",
    75: "Steady snowfall, strong",
    77: "Granular snow",
    80: "Showery rain, weak",
    81: "Showery rain, medium or strong",
    82: "Showery rain, torrential",
    85: "Showery snow, weak",
    86: "Showery snow, medium or strong",
    95: "Thunder without hail, weak or medium",
    96: "Thunder and hail, weak or medium",
    99: "Thunder and hail, strong",
}


def weather_indices() -> dict[str, Column]:
    """Return proxies for demand and renewable output, keyed by column name. Null inputs propagate."""
    heating = clip(HEATING_BASE_TEMP_C - F.col("temperature_c"), 0)
    cooling = clip(F.col("temperature_c") - COOLING_BASE_TEMP_C, 0)
    solar = clip(F.col("radiation_wm2") / FULL_SUN_WM2, 0, 1)
    wind = clip(F.col("wind_80m_ms") / RATED_WIND_MS, 0, 1) ** 3
    return {
        "heating_degrees": heating,
        "cooling_degrees": cooling,
        "solar_index": solar,
        "wind_index": wind,
        "renewables_index": 0.55 * wind + 0.45 * solar,
        "load_index": heating + 0.75 * cooling,
    }


def weather_label(code: Column) -> Column:
    """Map a weather code to its English label; `Unknown` if unmapped, null if the code is null."""
    labels = F.create_map(*map(F.lit, chain.from_iterable(WEATHER_CODE_LABELS.items())))
    return F.when(code.isNotNull(), F.coalesce(labels[code], F.lit("Unknown")))


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert a temperature from kelvin to degrees Celsius."""
    return kelvin - ZERO_CELSIUS_K
