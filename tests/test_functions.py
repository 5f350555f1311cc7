"""Tests that column expressions match their plain Python equivalents."""

import math
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from registry_mart.functions import calendar, coordinates, numbers, text
from registry_mart.session import create_local_dataframe
from tests.support.tables import utc_timestamp


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    """Evaluate ``expression`` on a column ``v`` containing ``values`` and return the results."""
    df = create_local_dataframe(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    "parse, valid, malformed",
    [
        (
            numbers.whole_number,
            {
                "12": 12,
                " 12 ": 12,
                "-3": -3,
                "+4": 4,
                "007": 7,
                str(2**63 - 1): 2**63 - 1,
            },
            ["x", "12.7", "20,123", "1e3", "12\n", "\t12", "١٢", str(2**63), "", None],
        ),
        (
            numbers.known_amount,
            {"1": 1, "0200": 200, "999999999": 999_999_999},
            ["0", "00", "-1", " 5", "1234567890"],
        ),
        (
            numbers.four_digit_year,
            {"2019": 2019, "0019": 19},
            ["19", "2019.0", "2019\n", "٢٠١٩"],
        ),
    ],
)
def test_malformed_numbers_become_null(spark, parse, valid, malformed):
    assert evaluate_expression(spark, parse("v"), [*valid, *malformed]) == [
        *valid.values(),
        *[None] * len(malformed),
    ]


def test_rounding_uses_exact_binary_value(spark):
    values = [number / 20_000 * 100 for number in range(-200, 20_001)] + [
        1234.55,
        -98765.45,
        1e18,
    ]
    assert evaluate_expression(
        spark, numbers.round_exact(F.col("v"), 1), values, "double"
    ) == [round(v, 1) for v in values]


def test_normalize_spaces_collapses_spaces_but_not_tabs(spark):
    assert evaluate_expression(
        spark, text.normalize_spaces("v"), ["  a   b ", "a\t\tb", " "]
    ) == ["a b", "a\t\tb", ""]


def test_concat_matching_names_preserves_order(spark):
    names = text.concat_matching_names(
        {"small": F.col("v") < 5, "odd": F.col("v") % 2 == 1}
    )
    assert evaluate_expression(spark, names, [1, 7, 8, None], "int") == [
        "small,odd",
        "odd",
        None,
        None,
    ]


def test_calendar_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        utc_timestamp("2020-03-01"),
        utc_timestamp("2020-02-29 23:59:59.999999"),
        utc_timestamp("1969-12-31 23:59:59.5"),
    ]
    periods = F.array(
        calendar.utc_date("v"),
        calendar.utc_week_start("v"),
        calendar.utc_month_start("v"),
    )
    assert evaluate_expression(spark, periods, timestamps, "timestamp") == [
        [date(2020, 3, 1), date(2020, 2, 24), date(2020, 3, 1)],
        [date(2020, 2, 29), date(2020, 2, 24), date(2020, 2, 1)],
        [date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)],
    ]


@pytest.mark.parametrize(
    "pattern, limit",
    [(coordinates.LONGITUDE_PATTERN, 180), (coordinates.LATITUDE_PATTERN, 90)],
)
def test_coordinate_patterns_match_only_values_in_range(spark, pattern, limit):
    texts = [
        f"{prefix}{integer}{fraction}"
        for prefix in ("", "-", "0")
        for integer in range(300)
        for fraction in ("", ".0", ".01")
    ]
    assert evaluate_expression(spark, text.matches_fully("v", pattern), texts) == [
        abs(Decimal(v)) <= limit for v in texts
    ]


@pytest.mark.parametrize("decimals", [1, 2])
def test_grid_index_uses_exact_decimal_value(spark, decimals):
    texts = [f"{number / 1000:.3f}" for number in range(-3000, 3000)]
    texts += [
        "7",
        "-7",
        "-0.0",
        "0.2999999999999999999999",
        "-0.3000000000000000000001",
    ]
    points = create_local_dataframe(
        spark,
        [(value, float(value)) for value in texts],
        "written string, degrees double",
    )
    cells = [
        row[0]
        for row in points.select(
            coordinates.grid_index("degrees", "written", decimals)
        ).collect()
    ]
    assert cells == [math.floor(Decimal(value) * 10**decimals) for value in texts]


def test_distances_match_haversine_formula(spark):
    rng = Random(0)
    point_pairs = [
        [rng.uniform(-limit, limit) for limit in (180, 90, 180, 90)] for _ in range(200)
    ]
    point_pairs += [
        [179.99, 10.0, -179.99, 10.0],
        [0.0, 90.0, 120.0, 90.0],
        [5.0, 5.0, 5.0, 5.0],
    ]

    def haversine(lon1, lat1, lon2, lat2):
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return (
            2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
        )

    vectors = (
        coordinates.unit_vector(F.col("v")[offset], F.col("v")[offset + 1])
        for offset in (0, 2)
    )
    actual = evaluate_expression(
        spark,
        coordinates.squared_chord_to_km(coordinates.squared_distance(*vectors)),
        point_pairs,
        "array<double>",
    )
    assert actual == pytest.approx(
        [haversine(*map(math.radians, pair)) for pair in point_pairs], abs=1e-7
    )
