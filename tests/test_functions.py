"""Edge-case tests for column expressions."""

from pyspark.sql import functions as F

from skyledger.functions import times, values, wind
from tests.building import INF, NAN, at, make_df
from tests.comparing import collect_rows


def evaluate(spark, inputs, expression) -> list:
    return [
        value
        for (value,) in collect_rows(make_df(spark, x=list(inputs)).select(expression))
    ]


def test_parse_utc_applies_offsets_and_defaults_to_utc(spark):
    cases = {
        "2006-04-01 00:00:00.000 +0200": "2006-03-31 22:00",
        "2023-12-31 23:45:00.250 -0030": "2024-01-01 00:15:00.250",
        "2023-01-01 05:45:00.000 +0545": "2023-01-01 00:00",
        "2024-02-29 12:00:00.000": "2024-02-29 12:00",
        "2023-09-24 03:00:00.000": "2023-09-24 03:00",
    }
    assert evaluate(spark, cases, times.parse_utc("x")) == [
        at(text) for text in cases.values()
    ]


def test_parse_utc_returns_null_for_invalid_timestamps(spark):
    # Synthetic malformed and out-of-range timestamps.
    invalid_timestamps = [
        None,
        "",
        "junk",
        "12:30:00",
        "2023-02-29 00:00:00.000 +0000",
        "2023-06-11 24:00:00.000",
        "2023-06-11 23:59:60.000",
        "2023-06-11T12:00:00.000",
        "2023-06-11 12:00:00",
        "2023-06-11 12:00:00.000 +01:00",
        "2023-06-11 12:00:00.000 +0160",
        "2023-06-11 12:00:00.000\n",
        " 2023-06-11 12:00:00.000",
        "0000-06-11 12:00:00.000",
        "２０２３-06-11 12:00:00.000",
    ]
    assert set(evaluate(spark, invalid_timestamps, times.parse_utc("x"))) == {None}


def test_epoch_hour_rounds_down_before_1970(spark):
    hour_start = times.from_epoch_hour(times.epoch_hour(times.parse_utc("x")))
    assert evaluate(spark, ["1969-12-31 23:59:59.999"], hour_start) == [
        at("1969-12-31 23:00")
    ]


def test_wind_strength_applies_thresholds_after_unit_conversion(spark):
    cases = [
        (None, "Calm"),
        (NAN, "Calm"),
        (-1.0, "Calm"),
        (5.4, "Calm"),
        (5.41, "Light Air"),
        (11.88, "Light Breeze"),
        (19.44, "Light Breeze"),
        (28.44, "Gentle Breeze"),
        (38.51, "Moderate Breeze"),
        (38.52, "Fresh Breeze"),
        (49.68, "Fresh Breeze"),
        (61.56, "Strong Breeze"),
        (74.52, "Near Gale"),
        (87.84, "Gale"),
        (102.24, "Strong Gale"),
        (117.36, "Storm"),
        (117.37, "Violent Storm"),
        (INF, "Violent Storm"),
    ]
    speeds, labels = zip(*cases)
    assert evaluate(spark, speeds, wind.wind_strength("x")) == list(labels)


def test_missing_values_are_out_of_range_but_neither_below_nor_above(spark):
    checks = F.array(
        values.outside("x", -1, 1), values.below("x", -1), values.is_above("x", 1)
    )
    assert evaluate(spark, [None, NAN, -1.0, 1.0, -1.5, INF], checks) == [
        [True, False, False],
        [True, False, False],
        [False, False, False],
        [False, False, False],
        [True, True, False],
        [True, False, True],
    ]


def test_normalise_label_only_trims_spaces_and_lowercases_ascii(spark):
    labels = evaluate(
        spark, [" Rain ", "\tSNOW", "GRÉSIL"], values.normalise_label("x")
    )
    assert labels == ["rain", "\tsnow", "grÉsil"]
