"""Edge case tests for column expressions."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridframe.functions import market, numbers, text, times, weather
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    setting,
    collect_tuples,
    utc,
)

TEXT_PARSING_CASES = {
    numbers.number: {
        "1.5": 1.5,
        " -2 ": -2.0,
        "1.0E7": 1e7,
        "1e-120": 1e-120,
        "1.5E+003": 1500.0,
        "1" + "0" * 250: 1e250,
        "-1e309": None,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "1,5": None,
        "": None,
    },
    numbers.comma_number: {"3,7": 3.7, " 7": 7.0, "1.234,5": None, "k.A.": None},
    numbers.loose_number: {
        "1.234,5": 1234.5,
        "1.234": 1.234,
        "1,234.5": 1.2345,
        "-1\xa0000 ,5": -1000.5,
        "-": None,
        "null": None,
    },
    numbers.whole_number: {
        "2024": 2024,
        "2024.0": 2024,
        "03890": 3890,
        "2024.5": None,
        "99999999999": None,
        "": None,
    },
    times.parse_instant: {
        "2024-10-27 02:30:00": utc("2024-10-27 02:30"),
        "2024-10-27T02:30:00.250+01:00": utc("2024-10-27 01:30:00.250"),
        "2024-10-27T02:30": utc("2024-10-27 02:30"),
        "2024-10-27T02:30-0230": utc("2024-10-27 05:00"),
        " 2024-10-27 ": utc("2024-10-27"),
        "2024-02-30 00:00:00": None,
        "2024": None,
        "12:00:00": None,
        "today": None,
    },
    times.parse_date: {
        "2024-10-27": date(2024, 10, 27),
        "2024-10-27T23:30:00-05:00": date(2024, 10, 27),
        "2024-13-40": None,
        "2024-10": None,
    },
    times.parse_period_start: {
        "2024-11": utc("2024-11-01"),
        "2024-11-04T11": utc("2024-11-04 11:00"),
        "2024-11-04T25": None,
        "2024": None,
    },
    text.slug: {
        "Hydro Run-of-river ": "hydro_run_of_river",
        "Über": "ber",
        "--": "value",
    },
    text.spell_umlauts: {"Überhöhung": "ueberhoehung"},
    market.country_in_label: {
        "DE": "DE",
        "DE-LU": "DE",
        "IT(North)": "IT",
        "France (FR)": "FR",
        "AA (BB)": "BB",
        "DK1": None,
        "de": None,
        "DE\n": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function", TEXT_PARSING_CASES, ids=lambda function: function.__name__
)
def test_text_parsing(spark, function, ansi):
    cases = {**TEXT_PARSING_CASES[function], None: None}
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        df = make_dataframe(spark, "text string", [(case,) for case in cases])
        assert dict(collect_tuples(df.select("text", function("text")))) == cases


@pytest.mark.parametrize(
    ("wall", "options", "expected"),
    [
        ("2024-07-01 12:00", {}, "2024-07-01 10:00"),
        ("2024-10-27 02:30", {}, "2024-10-27 00:30"),
        ("2024-10-27 02:30", {"repeated": "later"}, "2024-10-27 01:30"),
        ("2024-10-27 02:00", {"repeated": "null"}, None),
        ("2024-10-27 03:00", {"repeated": "null"}, "2024-10-27 02:00"),
        ("2024-03-31 02:30", {}, None),
        ("2024-03-31 02:30", {"skipped": "forward"}, "2024-03-31 01:00"),
    ],
)
def test_from_local_time_handles_dst_transitions(spark, wall, options, expected):
    result = spark.range(1).select(times.from_local_time(F.lit(utc(wall)), **options))
    assert collect_tuples(result) == [(expected and utc(expected),)]


def test_time_rounding_handles_pre_epoch_timestamps(spark):
    ts = F.lit(utc("1969-12-31 23:50"))
    result = spark.range(1).select(
        times.floor_time(ts, times.QUARTER_HOUR),
        times.ceil_time(ts, times.QUARTER_HOUR),
        times.utc_date(ts),
        times.period_of_day(ts),
    )
    assert collect_tuples(result) == [
        (utc("1969-12-31 23:45"), utc("1970-01-01"), date(1969, 12, 31), 23)
    ]


def test_numeric_functions_propagate_nulls(spark):
    df = make_dataframe(spark, "x double", [(-1.0,), (0.0,), (5.0,), (None,)])
    x = F.col("x")
    result = df.select(
        numbers.clip(x, 0, 1),
        numbers.band(x, [0, 5]),
        numbers.percent(F.lit(1), x),
        numbers.row_mean(x, x * 3),
    )
    assert collect_tuples(result) == [
        (0.0, 1, -100.0, -2.0),
        (0.0, 2, None, 0.0),
        (1.0, 3, 20.0, 10.0),
        (None, None, None, None),
    ]


def test_fingerprint_treats_null_as_empty_string(spark):
    result = spark.range(1).select(
        text.sha256_fingerprint(F.lit("ä"), F.lit(None), F.lit(3))
    )
    assert collect_tuples(result) == [(hashlib.sha256("ä||3".encode()).hexdigest(),)]


def test_weather_indices_and_labels(spark):
    schema = "temperature_c double, radiation_wm2 double, wind_80m_ms double, code int"
    df = make_dataframe(
        spark,
        schema,
        [(10.0, 500.0, 6.0, 45), (26.0, -1.0, 30.0, 4), (None, 2000.0, None, None)],
    )
    assert_rows_equal(
        df.select(
            *weather.weather_indices().values(), weather.weather_label(F.col("code"))
        ),
        [
            (8, 0, 0.5, 0.125, 0.29375, 8, "Fog without rime"),
            (0, 4, 0, 1, 0.55, 3, "Unknown"),
            (None, None, 1, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "expected", [[], [(1, 1.0)] * 2, [(1, 1.001)], [(1, None)], [(2, 1.0)]]
)
def test_assert_rows_equal_detects_mismatches(spark, expected):
    with pytest.raises(AssertionError):
        assert_rows_equal(
            make_dataframe(spark, "key int, value double", [(1, 1.0)]), expected
        )


def test_known_weather_codes_have_unique_labels(spark):
    known_codes = [0, 1, 2, 3, 45, 48, 51, 53, 55, 56, 57, 61, 63, 65, 66, 67]
    known_codes += [71, 73, 75, 77, 80, 81, 82, 85, 86, 95, 96, 99]
    labels = dict(
        collect_tuples(
            spark.range(-1, 101).select("id", weather.weather_label(F.col("id")))
        )
    )
    assert [code for code, label in labels.items() if label != "Unknown"] == known_codes
    assert len({labels[code] for code in known_codes} - {None, ""}) == len(known_codes)
