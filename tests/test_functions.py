"""Tests for the cost, time and message-level column functions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal, localcontext
from itertools import product

from tallymart.functions import times
from tallymart.functions.amounts import COST_TYPE, bulk_cost, percent, token_cost
from tallymart.functions.usage import (
    consumed_tokens,
    is_consistent,
    total_tokens,
    has_log_content,
)
from tests.awkward import BLANK_LOGS, NON_BLANK_LOGS
from tests.support import at, make_df, sorted_rows


def test_costs_preserve_precision_with_wider_input_types(spark):
    prices = [
        Decimal("0.000001"),
        Decimal("999999999.999999"),
        Decimal("999999999999.999999"),
    ]
    cases = list(product([-1, 1, 2**31 - 1], prices))
    df = make_df(spark, "tokens bigint, price decimal(30, 6)", cases)
    costs_df = df.select(
        "*", token_cost("tokens", "price"), bulk_cost("tokens", "price")
    )
    assert costs_df.schema[2].dataType == COST_TYPE
    with localcontext(prec=50):
        assert sorted_rows(costs_df) == [
            (n, price, *[n * price / 1000] * 2) for n, price in cases
        ]


def test_percent_is_null_for_zero_or_null_denominator(spark):
    df = make_df(spark, "part int, whole int", [(1, 0), (1, None), (1, 8)])
    assert sorted_rows(df.select(percent(df.part, df.whole))) == [
        (None,),
        (None,),
        (12.5,),
    ]


def test_only_spaces_tabs_and_newlines_count_as_blank_log(spark):
    logs_df = make_df(
        spark, "log string", [(log,) for log in BLANK_LOGS + NON_BLANK_LOGS]
    )
    flags = dict(sorted_rows(logs_df.select("log", has_log_content("log"))))
    assert flags == dict.fromkeys(BLANK_LOGS, False) | dict.fromkeys(
        NON_BLANK_LOGS, True
    )


def test_is_consistent_requires_error_flag_to_match_completion_tokens(spark):
    cases = product([True, False, None], [0, 5, -1, None])
    messages_df = make_df(spark, "is_error boolean, completion_tokens int", cases)
    assert sorted_rows(messages_df.where(is_consistent())) == [(False, 5), (True, 0)]


def test_token_sums_do_not_overflow_int32(spark):
    cases = [(2**31 - 1, 2**31 - 1), (None, -3)]
    messages_df = make_df(spark, "prompt_tokens int, completion_tokens int", cases)
    sums_df = messages_df.select(total_tokens(), consumed_tokens())
    assert sorted_rows(sums_df) == [(-3, 0), (2**32 - 2, 2**32 - 2)]


def test_time_functions_ignore_dst_in_session_timezone(spark):
    dst_gap_time = times.timestamp_literal(at("2026-03-08 02:34:56"))
    result_df = spark.range(1).select(
        times.floor_time(dst_gap_time, 5 * times.MINUTE),
        times.elapsed(
            times.timestamp_literal(at("2026-03-08 01:34:56")), dst_gap_time, times.HOUR
        ),
        times.date_key(dst_gap_time),
        times.ceil_to_date(dst_gap_time),
    )
    assert sorted_rows(result_df) == [
        (at("2026-03-08 02:30"), 1.0, "20260308", date(2026, 3, 9))
    ]


def test_pre_epoch_timestamps_round_down(spark):
    floored = times.floor_time(
        times.timestamp_literal(at("1969-12-31 23:59:59.5")), times.HOUR
    )
    key = times.date_key(times.timestamp_literal(at("0987-06-05")))
    assert sorted_rows(spark.range(1).select(floored, key)) == [
        (at("1969-12-31 23:00"), "09870605")
    ]


def test_timezone_aware_datetime_is_converted_to_utc():
    assert times.as_utc(at("2026-07-01T04:00+07:00")) == at("2026-06-30 21:00")
