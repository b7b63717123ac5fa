"""Test column expressions against hand-picked cases and Python's exact arithmetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from changefeed.functions import labels, numbers, text, times
from tests.building import at, make_df
from tests.comparing import collect_sorted_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input to its expected value."""

    def assert_expression_results(expression, data_type, cases):
        input_df = make_df(spark, f"place int, value {data_type}", enumerate(cases))
        outputs = [
            value
            for _, value in collect_sorted_rows(
                input_df.select("place", expression(col("value")).alias("result"))
            )
        ]
        assert dict(zip(cases, outputs)) == cases

    return assert_expression_results


def test_parse_event_time_requires_valid_timestamp_in_strict_format(check):
    rejected = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00.Z",
        "2025-03-09T02:30:00.1234Z",
        "2025-03-09T02:30:00-05:00Z",
        "2025-03-09 02:30:00Z",
        " 2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00Z\n",
        "2025-02-30T02:30:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T23:59:60Z",
        "0000-01-01T00:00:00Z",
        "２０２５-03-09T02:30:00Z",
        None,
    ]
    accepted = {
        "2025-03-09T02:30:00Z": at("02:30"),
        "2025-03-09T02:30:00.5Z": at("02:30:00.500"),
    }
    check(times.parse_event_time, "string", accepted | dict.fromkeys(rejected))


def test_iso_formats_strip_trailing_zeros_or_truncate_to_milliseconds(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    trimmed_cases = {
        at("02:30"): "2025-03-09T02:30:00",
        at("02:30:00.600"): "2025-03-09T02:30:00.6",
    }
    check(
        times.iso_text,
        "timestamp",
        {**trimmed_cases, before_epoch: "1969-12-31T23:59:59.999999", None: None},
    )
    millis_cases = {
        at("02:30"): "2025-03-09T02:30:00.000Z",
        before_epoch: "1969-12-31T23:59:59.999Z",
        None: None,
    }
    check(times.iso_millis_text, "timestamp", millis_cases)


def test_periods_use_utc_and_support_pre_epoch_timestamps(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59)
    hours = {
        at("02:59:59"): at("02:00"),
        at("03:00"): at("03:00"),
        before_epoch: datetime(1969, 12, 31, 23),
    }
    check(lambda time: times.period_start(time, times.HOUR), "timestamp", hours)
    check(
        times.utc_day,
        "timestamp",
        {at("00:00"): date(2025, 3, 9), before_epoch: date(1969, 12, 31)},
    )
    check(times.hour_of_day, "timestamp", {at("00:00"): 0, before_epoch: 23})


def test_bot_percentage_rounds_exact_binary_value(spark):
    pairs = [
        (total, bots)
        for total in (16, 80, 400, 2000, 4000, -2000)
        for bots in range(abs(total) + 50)
    ]
    actual = make_df(spark, "total bigint, bots bigint", pairs).withColumn(
        "percentage", numbers.bot_percentage(col("total"), col("bots"))
    )

    def compute_expected(total, bots):
        return float(
            Decimal(bots / total * 100).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )

    assert (
        compute_expected(16, 1),
        compute_expected(80, 23),
        compute_expected(2000, 3),
    ) == (6.3, 28.7, 0.1)
    assert collect_sorted_rows(actual) == sorted(
        (total, bots, compute_expected(total, bots)) for total, bots in pairs
    )


def test_bot_and_human_metrics_handle_zero_total_and_bots_exceeding_total(check):
    check(
        lambda total: numbers.bot_percentage(total, lit(9)),
        "bigint",
        {0: 0.0, 5: 180.0},
    )
    check(
        lambda total: numbers.human_count(total, lit(9)),
        "bigint",
        {42: 33, 5: 0, -(2**63): 0, None: None},
    )


def test_parse_integer_requires_ascii_digits_within_range(check):
    cases = {" +7 ": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "1.0", "1e3", "\t7", "٧", ""])
    check(lambda value: text.parse_integer(value, "bigint"), "string", cases)


def test_truncate_counts_code_points(check):
    check(
        lambda value: text.truncate(value, 2),
        "string",
        {"😀😀": "😀😀", "😀😀😀": "😀😀…", None: None},
    )


def test_labels(check):
    clock_cases = {
        "2025-03-09 02:35:59.999999999Z": "02:35",
        "2025-02-30T10:00:00": "2025-02-30T10:00:00",
        "": "n/a",
    }
    check(labels.clock_label, "string", {**clock_cases, None: "n/a"})
    check(
        lambda value: labels.clock_label(value, seconds=True),
        "string",
        {"2025-03-09T02:35:59.9": "02:35:59"},
    )
    check(
        labels.count_label,
        "bigint",
        {999: "999", -1204031: "-1,204,031", 2**63 - 1: f"{2**63 - 1:,}"},
    )
    check(
        labels.percent_label,
        "double",
        {7.0: "7.0%", 0.1: "0.1%", 123456789.5: "123456789.5%"},
    )
