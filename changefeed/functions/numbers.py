"""Arithmetic helpers for count columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    try_divide,
    try_subtract,
    when,
)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers without converting to floating point."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def human_count(total: Column, bot_count: Column) -> Column:
    """Return the non-bot event count, clamped to 0 for corrupt rows where the bot count exceeds the total."""
    return when(total > bot_count, try_subtract(total, bot_count)).when(
        total <= bot_count, lit(0)
    )


def bot_percentage(total: Column, bot_count: Column) -> Column:
    """Return the percentage of bot events to one decimal place, or 0 if the total is 0."""
    return coalesce(round_to_tenth(try_divide(bot_count, total) * 100), lit(0.0))


def round_to_tenth(value: Column) -> Column:
    """Round a double's exact binary value to one decimal place, with ties rounded away from zero.

    This matches browser formatting: 0.15 is stored as 0.1499... and rounds to 0.1, whereas Spark rounds the shortest
    decimal representation and returns 0.2. Multiplying by ten can itself produce a false tie, so the product is
    computed as 8x + 2x. Both terms are exact, so the rounding error of the sum can be recovered.
    """
    times_eight, times_two = value * 8, value * 2
    scaled = times_eight + times_two
    is_overestimate = (times_two - (scaled - times_eight)) * value < 0
    # If the sum's magnitude exceeds the exact product's, move it one ULP toward zero to avoid a false tie.
    return F.round(scaled * when(is_overestimate, 1 - 2**-53).otherwise(1.0)) / 10
