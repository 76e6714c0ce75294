"""Test column expressions against exact results computed in Python."""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from adtally.functions import metrics, text, times
from adtally.session import settings
from adtally.sources.scratch import create_small_dataframe
from tests.support import parse_timestamp, to_tuples


def round_half_up(value: Fraction, places: int) -> float:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return math.copysign(units / 10**places, value)


def test_percent_is_exact_for_all_small_counts(spark):
    counts = spark.range(200 * 800).selectExpr(
        "id % 200 AS part", "id DIV 200 AS whole"
    )
    result = counts.select("*", metrics.percent(F.col("part"), F.col("whole")))
    for part, whole, actual in to_tuples(result):
        assert actual == (
            round_half_up(Fraction(100 * part, whole), 2) if whole else None
        )


@pytest.mark.parametrize("places", [2, 4, 6])
def test_rounded_ratio_is_exact_for_boundary_values(spark, places):
    amounts = ["0", "0.01", "-0.05", "1000", "123456789012.35", "999999999999.99"]
    counts = [1, 3, 7, 160, 200, 20_000, 20_001, 10**15 + 1]
    cases = [(Decimal(amount), count) for amount in amounts for count in counts]
    df = create_small_dataframe(spark, cases, "amount DECIMAL(14,2), n BIGINT")
    ratio = metrics.rounded_ratio(F.col("amount"), F.col("n"), places)
    for amount, count, actual in to_tuples(df.select("*", ratio)):
        assert actual == round_half_up(Fraction(amount) / count, places)


def test_parse_label_list_drops_empty_and_duplicate_items_but_keeps_tabs(spark):
    df = create_small_dataframe(
        spark, [[" Jazz,,jazz , CAFÉS,a\t"], [" , "], [None]], "items STRING"
    )
    actual = to_tuples(df.select(text.parse_label_list("items")))
    assert actual == [(["jazz", "cafés", "a\t"],), ([],), ([],)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    timestamps = [
        "1969-12-31 23:59:59.5",
        "2026-03-08 02:30:00.000001",
        "9999-12-31 23:59:59",
    ]
    time_col = F.col("time")
    half_hour = timedelta(minutes=30)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result = create_small_dataframe(
            spark, zip(map(parse_timestamp, timestamps)), "time TIMESTAMP_NTZ"
        ).select(
            times.epoch_micros(time_col),
            times.time_bucket(time_col, half_hour),
            times.weekday_name(time_col),
        )
        assert to_tuples(result) == [
            (
                (timestamp - times.EPOCH) // times.MICROSECOND,
                (timestamp - times.EPOCH) // half_hour,
                times.WEEKDAYS[timestamp.weekday()],
            )
            for timestamp in map(parse_timestamp, timestamps)
        ]
