"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import partial

import pytest

from tallymart.functions.times import DAY
from tallymart.reports import estimates
from tallymart.sources.warehouse import REPORTS
from tests.support import at, query_definition, deliver, sorted_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write extracts with more users and conversations in a month than a sketch counts exactly."""
    start, num_users = at("2026-01-01"), 60_000
    conversation_ids = [*range(num_users), *[0] * 30_000, *[1] * 930, *[2] * 700]
    return deliver(
        tmp_path_factory.mktemp("crowded"),
        chat_conversations=[
            {"id": f"c{n}", "user_id": f"u{n}", "created_at": start}
            for n in range(num_users)
        ],
        chat_messages=[
            {
                "id": f"m{n}",
                "conversation_id": f"c{conversation_id}",
                "prompt_tokens": n * 7919 % 100_003,
                "created_at": start + (n % 20 if n else 70) * DAY,
            }
            for n, conversation_id in enumerate(conversation_ids)
        ],
    )


@pytest.fixture(params=["sample", "awkward", "crowded", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_monthly_users_are_within_five_percent(spark, folder):
    exact_counts = query_definition(
        folder,
        "attributed_messages",
        "SELECT date_trunc('month', created_at)::DATE, model_id, count(DISTINCT user_id)"
        " WHERE user_id IS NOT NULL GROUP BY ALL",
    )
    assert sorted_rows(estimates.approx_active_users(spark, folder)) == [
        (*group, pytest.approx(users, rel=0.05, abs=2))
        for *group, users in sorted_rows(exact_counts)
    ]


def test_monthly_users_do_not_depend_on_partitioning(spark, large, crowded_dir):
    default_df, large_df = (
        estimates.approx_active_users(session, crowded_dir)
        for session in (spark, large)
    )
    assert sorted_rows(default_df) == sorted_rows(large_df)


def test_rolling_users_from_stored_sketches_are_within_six_percent(
    spark, folder, warehouse
):
    actual = sorted_rows(
        estimates.approx_rolling_active_users(spark, folder, warehouse.root)
    )
    exact_counts = query_definition(
        folder, "rolling_active_users", "SELECT usage_date, users_30d"
    )
    first_seen_sql = (
        "SELECT min(created_at)::DATE WHERE user_id IS NOT NULL GROUP BY user_id"
    )
    first_seen_dates = sorted_rows(
        query_definition(folder, "attributed_messages", first_seen_sql)
    )
    approx = partial(pytest.approx, rel=0.06, abs=2)
    assert actual == [
        (day, approx(users), approx(bisect_right(first_seen_dates, (day,))))
        for day, users in sorted_rows(exact_counts)
    ]
    sketches_df = warehouse.table(REPORTS, "daily_user_sketches").read()
    assert sketches_df.where("length(users) > 17000").isEmpty()


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    tokens_by_group = {}
    for token_type in ("prompt", "completion"):
        tokens_sql = f"SELECT model_id, list({token_type}_tokens) WHERE {token_type}_tokens > 0 GROUP BY ALL"
        for model, tokens in sorted_rows(
            query_definition(folder, "staged_messages", tokens_sql)
        ):
            tokens_by_group[model, token_type] = sorted(tokens)
    actual = sorted_rows(estimates.approx_token_percentiles(spark, folder))
    assert [row[:4] for row in actual] == sorted_rows(
        (*key, len(v), v[-1]) for key, v in tokens_by_group.items()
    )
    for model, token_type, count, _, *percentiles in actual:
        assert percentiles == sorted(percentiles)
        sorted_tokens = tokens_by_group[model, token_type]
        tolerance = 0.002 * count + 1
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            lower = bisect_left(sorted_tokens, value)
            upper = bisect_right(sorted_tokens, value)
            assert (
                lower < upper
                and lower + 1 - tolerance <= quantile * count <= upper + tolerance
            )


def test_heavy_hitter_conversations_are_detected_within_error_bounds(spark, folder):
    exact_counts = run_sql(
        folder,
        """SELECT date_trunc('month', created_at)::DATE AS month_start, conversation_id, count(*),
            (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT
        FROM chat_messages WHERE conversation_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY month_start, conversation_id""",
    )
    rows = sorted_rows(estimates.approx_heavy_conversations(spark, folder))
    heavy_hitters = {row[:2]: row[2:] for row in rows}
    assert len(heavy_hitters) == len(rows)
    for month, conversation_id, count, total in sorted_rows(exact_counts):
        if estimate := heavy_hitters.pop((month, conversation_id), None):
            assert count >= 0.008 * total
            assert estimate == (pytest.approx(count, abs=0.002 * total), total)
        else:
            assert count < 0.01 * total
    assert not heavy_hitters
