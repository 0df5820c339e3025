"""Test scalar expressions on edge cases that naive Spark implementations get wrong."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType

from tests.builders import values
from tripmill.functions import clock, macros, money
from tripmill.functions.casts import to_integer
from tripmill.functions.columns import matches_any_combination

# This local time doesn't exist in the test session's time zone because of daylight saving.
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30, 0, 500000)


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def amount(value):
    return money.to_numeric(lit(value))


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    timestamp = clock.timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    assert evaluate(clock.hour_start(timestamp)) == datetime(2019, 3, 10, 2)
    assert evaluate(clock.month_start(timestamp)) == datetime(2019, 3, 1)
    assert (
        evaluate(clock.seconds_between(clock.day_start(timestamp), timestamp)) == 9000.5
    )
    assert (
        evaluate(clock.to_utc_ntz(expr(f"TIMESTAMP '{DST_GAP_TIMESTAMP}Z'")))
        == DST_GAP_TIMESTAMP
    )


@pytest.mark.parametrize(
    "time", [DST_GAP_TIMESTAMP, datetime(1969, 12, 31, 23, 59, 59, 999999)]
)
def test_timestamp_ntz_round_trips_through_utc(evaluate, time):
    assert (
        evaluate(
            clock.to_utc_ntz(clock.from_utc_ntz(clock.timestamp_ntz_literal(time)))
        )
        == time
    )


@pytest.mark.parametrize("edge", [datetime(2019, 3, 10, 2), datetime(1970, 1, 1)])
def test_time_bucket_start_is_inclusive(evaluate, edge):
    timestamps = (edge - clock.MICROSECOND, edge, edge + timedelta(minutes=59))
    before, first, last = (
        evaluate(clock.time_bucket(clock.timestamp_ntz_literal(t), clock.HOUR))
        for t in timestamps
    )
    assert before + 1 == first == last


def test_money_arithmetic_preserves_nine_decimal_places(evaluate):
    large = amount("123456789012.000000001")
    tiny = amount("0.000000003")
    assert evaluate(money.add(large, tiny, tiny)) == Decimal("123456789012.000000007")
    assert evaluate(money.subtract(large, tiny)) == Decimal("123456789011.999999998")
    assert evaluate(money.multiply(tiny, lit(-7))) == Decimal("-0.000000021")
    assert evaluate(money.multiply(-large, lit(10**15))) == Decimal(
        "-123456789012.000000001e15"
    )


def test_mean_rounds_down_just_below_half(spark):
    amounts = spark.range(200_001).select(
        amount(expr("if(id < 100000, 1e-9, 0)")).alias("x")
    )
    assert amounts.agg(money.mean("x")).first()[0] == 0
    assert amounts.limit(200_000).agg(money.mean("x")).first()[0] == Decimal("1e-9")


@pytest.mark.parametrize(
    ("stored", "whole"),
    [
        (0.5, 1),
        (1.4, 1),
        (2.5, 3),
        (-2.5, -3),
        (float("nan"), None),
        (float("-inf"), None),
    ],
)
def test_to_integer_rounds_to_nearest(evaluate, stored, whole):
    assert evaluate(to_integer(lit(stored), DoubleType())) == whole


def test_to_integer_raises_on_overflow(evaluate):
    with pytest.raises(ArithmeticException):
        evaluate(to_integer(lit(1e19), DoubleType()))


def test_decode_escapes_quotes_and_backslashes_in_labels(evaluate):
    labels = {1: "it's a \\ sign"}
    assert evaluate(expr(macros.decode("1", labels))) == labels[1]
    assert evaluate(expr(macros.decode("2", labels))) is None


def test_matches_any_combination_uses_null_safe_tuple_matching(spark):
    df = spark.sql(
        "VALUES ('a', 1), ('a', 2), ('b', 1), ('b', NULL), (NULL, 1) AS rows(x, y)"
    )

    def get_matching_rows(*combinations):
        return values(
            df.filter(matches_any_combination(["x", "y"], combinations)), "x", "y"
        )

    assert get_matching_rows(("a", 2), ("b", None), (None, 1)) == [
        ("a", 2),
        ("b", None),
        (None, 1),
    ]
    assert get_matching_rows(("a",)) == [("a", 1), ("a", 2)]
    assert get_matching_rows() == []
