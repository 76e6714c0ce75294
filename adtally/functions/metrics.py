"""Event counters, and the ratios and risk rules derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.text import label

# Maps each counter to the event type it counts. Other event types are not counted.
COUNTER_EVENT_TYPES = {
    "impressions": "impression",
    "clicks": "click",
    "likes": "like",
    "shares": "share",
    "conversions": "conversion",
}
COUNTERS = tuple(COUNTER_EVENT_TYPES)
CTR_COUNTERS = ("impressions", "clicks")


def is_event_type(*event_types: str) -> Column:
    """Check whether the trimmed, lowercased ``event_type`` is one of the given lowercase types."""
    return label("event_type").isin(*event_types)


def count_events(counters: Sequence[str] = COUNTERS) -> list[Column]:
    """Return one aggregate expression per counter that counts the matching raw events."""
    return [
        F.count_if(is_event_type(COUNTER_EVENT_TYPES[name])).alias(name)
        for name in counters
    ]


def sum_counters(counters: Sequence[str] = COUNTERS) -> list[Column]:
    """Return aggregates that roll up counters from a finer grain; an all-null group sums to 0."""
    return [coalesce_zero(F.sum(name)).alias(name) for name in counters]


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count with 0, for example after an outer join."""
    return F.coalesce(count, F.lit(0))


def fill_null_counters(counters: Sequence[str]) -> list[Column]:
    """Apply :func:`coalesce_zero` to each column, preserving the column names."""
    return [coalesce_zero(name).alias(name) for name in counters]


def rounded_ratio(amount: Column, count: Column, scale: int) -> Column:
    """Return ``amount / count`` as a double, rounded half away from zero; null if ``count`` is 0.

    ``amount`` may have up to two decimal places. Floating-point division would round 14.375 down,
    and decimal division would round twice, so the last digit is computed with integer division.
    """
    scaled_amount = amount.cast("decimal(24,2)") * (2 * 10**scale)
    rounding_offset = F.when(amount < 0, -count).otherwise(count)
    quotient = F.call_function(
        "div", scaled_amount + rounding_offset, F.nullif(count, F.lit(0)) * 2
    )
    return (quotient.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(
        "double"
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage with two decimal places; null if ``denominator`` is 0."""
    return rounded_ratio(numerator * 100, denominator, 2)


def ctr_percent(clicks: str = "clicks", impressions: str = "impressions") -> Column:
    """Return the CTR percentage. Clicks are not matched to impressions, so it can exceed 100."""
    return percent(F.col(clicks), F.col(impressions)).alias("ctr_percent")


def risk_flag(clicks: Column, impressions: Column) -> Column:
    """Return a struct of ``risk_level`` and ``reason`` based on the unrounded CTR."""

    def build_flag(risk_level: str, reason: str) -> Column:
        return F.struct(
            F.lit(risk_level).alias("risk_level"), F.lit(reason).alias("reason")
        )

    # Rules are evaluated in order; the first match determines the risk level and reason.
    return (
        F.when(impressions == 0, build_flag("High", "No impressions"))
        .when(clicks * 200 < impressions, build_flag("High", "Very low CTR (<0.5%)"))
        .when(clicks * 100 < impressions, build_flag("Medium", "Low CTR (<1%)"))
        .otherwise(build_flag("Low", "Healthy performance"))
    )
