"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallymart.functions.times import DAY
from tallymart.learning.churn import churn_risk_scores
from tallymart.learning.demand import token_demand_forecast
from tallymart.learning.segments import USAGE_FEATURES, user_usage_segments
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows_equal, at, query_definition, deliver, sorted_rows

TOKENS_SQL = "greatest(prompt_tokens::BIGINT, 0) + greatest(completion_tokens, 0)"

OUTCOMES_SQL = """
    SELECT user_id,
        min(DATE '2026-05-31' - created_at::DATE) FILTER (created_at < '2026-05-31') AS days_idle,
        count(*) FILTER (created_at >= '2026-05-31' AND created_at < '2026-06-30') = 0 AS churned
    WHERE user_id IS NOT NULL GROUP BY user_id HAVING days_idle <= 60
"""
DEMAND_SQL = f"""
    SELECT model_id, created_at::DATE AS forecast_date, sum({TOKENS_SQL})::DOUBLE AS demand GROUP BY ALL
"""
BASELINES_SQL = f"""
    SELECT model_id, DATE '2026-05-04' + unnest(range(14))::INT AS forecast_date,
        sum({TOKENS_SQL}) / 28 AS baseline_tokens
    WHERE model_id IS NOT NULL AND created_at >= '2026-04-06' AND created_at < '2026-05-04'
    GROUP BY model_id
"""
USER_FEATURES_SQL = f"""
    SELECT user_id, count(*) AS messages, count(DISTINCT created_at::DATE) AS active_days,
        avg({TOKENS_SQL}) AS avg_tokens
    WHERE user_id IS NOT NULL GROUP BY user_id
"""


@pytest.fixture(params=["awkward", "empty"])
def odd_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def area_under_curve(scores, labels):
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_churn_risk_meets_auc_and_calibration_bounds_on_holdout_month(
    spark, big_sample_dir
):
    outcomes = query_definition(
        big_sample_dir, "attributed_messages", OUTCOMES_SQL
    ).to_pandas()
    scored = (
        churn_risk_scores(spark, big_sample_dir).toArrow().to_pandas().merge(outcomes)
    )
    assert len(scored) == len(outcomes) and scored.churned.value_counts().min() >= 100
    baseline_auc = area_under_curve(scored.days_idle, scored.churned)
    assert area_under_curve(scored.churn_risk, scored.churned) >= baseline_auc - 0.03
    assert scored.churn_risk.mean() == pytest.approx(scored.churned.mean(), abs=0.15)


def test_every_recent_user_gets_a_churn_probability(spark, odd_dir):
    scores = churn_risk_scores(spark, odd_dir).toArrow()
    outcomes = query_definition(odd_dir, "attributed_messages", OUTCOMES_SQL)
    assert_rows_equal(scores.drop("churn_risk"), outcomes.drop("churned"))
    assert all(0 <= risk <= 1 for risk in scores["churn_risk"].to_pylist())


@pytest.mark.parametrize("sample", ["sample_dir", "big_sample_dir"])
def test_forecast_error_is_within_tolerance_of_mean_baseline(spark, request, sample):
    extracts_dir = request.getfixturevalue(sample)
    demand = query_definition(extracts_dir, "staged_messages", DEMAND_SQL).to_pandas()
    forecast = (
        token_demand_forecast(spark, extracts_dir)
        .toArrow()
        .to_pandas()
        .merge(demand, how="left")
    )
    errors = forecast[["forecast_tokens", "baseline_tokens"]].sub(
        forecast.demand.fillna(0), axis=0
    )
    assert (
        errors.forecast_tokens.abs().sum() <= 1.25 * errors.baseline_tokens.abs().sum()
    )


def test_forecast_learns_weekly_seasonality_despite_outlier(spark, tmp_path):
    days = [at("2026-04-06") + offset * DAY for offset in range(28)]
    messages = [
        {
            "id": str(day),
            "model_id": "m",
            "created_at": day,
            "prompt_tokens": 10 + day.weekday(),
        }
        for day in days
    ]
    messages[-1]["prompt_tokens"] = 500_000
    forecast = sorted_rows(
        token_demand_forecast(spark, deliver(tmp_path, chat_messages=messages))
    )
    assert forecast[0][1] == date(2026, 5, 4)
    assert [row[3] for row in forecast] == pytest.approx([*range(10, 17)] * 2)


def test_forecast_handles_one_day_of_history_and_uses_older_weeks(spark, tmp_path):
    def run_forecast(*days):
        defaults = {"model_id": "m", "prompt_tokens": 1_000_000}
        messages = [defaults | {"id": day, "created_at": at(day)} for day in days]
        extracts_dir = deliver(tmp_path / "-".join(days), chat_messages=messages)
        return [
            row[3] for row in sorted_rows(token_demand_forecast(spark, extracts_dir))
        ]

    assert min(run_forecast("2026-05-03")) > 0
    assert run_forecast("2026-01-01", "2026-02-01", "2026-05-03") > run_forecast(
        "2026-01-01", "2026-05-03"
    )


def test_every_recent_model_gets_a_forecast(spark, odd_dir):
    forecast = token_demand_forecast(spark, odd_dir).toArrow()
    assert_rows_equal(
        forecast.drop("forecast_tokens"),
        query_definition(odd_dir, "staged_messages", BASELINES_SQL),
    )
    assert all(
        0 <= tokens < np.inf for tokens in forecast["forecast_tokens"].to_pylist()
    )


@pytest.mark.parametrize(
    ("model", "cutoff"),
    [(churn_risk_scores, "2026-05-31"), (token_demand_forecast, "2026-05-04")],
)
def test_predictions_do_not_depend_on_future_rows_or_partitioning(
    spark, large, awkward_dir, tmp_path, model, cutoff
):
    tables = generate_edge_case_tables(seed=1)
    dated_messages = [row for row in tables.pop("chat_messages") if row["created_at"]]
    pre_cutoff_messages = [
        row for row in dated_messages if row["created_at"] < at(cutoff)
    ]
    predictions_df = model(
        large, deliver(tmp_path, chat_messages=pre_cutoff_messages, **tables)
    )
    assert sorted_rows(predictions_df) == sorted_rows(model(spark, awkward_dir))


def test_every_user_gets_features_and_a_segment(spark, odd_dir):
    users = user_usage_segments(spark, odd_dir).toArrow()
    assert_rows_equal(
        users.drop("segment"),
        query_definition(odd_dir, "attributed_messages", USER_FEATURES_SQL),
    )
    assert set(users["segment"].to_pylist()) == ({0, 1, 2, 3} if len(users) else set())


@pytest.mark.parametrize("sample", ["sample_dir", "big_sample_dir"])
def test_segments_converge_with_inertia_no_worse_than_quartiles(spark, request, sample):
    users = (
        user_usage_segments(spark, request.getfixturevalue(sample))
        .toArrow()
        .to_pandas()
    )
    users = users.sort_values(["messages", "user_id"], ignore_index=True)
    log_features = np.log1p(users[list(USAGE_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(users.segment).mean()
    distances = {
        segment: ((scaled_features - centroid) ** 2).sum(axis=1)
        for segment, centroid in centroids.iterrows()
    }
    assert (pd.DataFrame(distances).idxmin(axis=1) == users.segment).mean() >= 0.98
    assert compute_inertia(users.segment) <= compute_inertia(
        users.index * 4 // len(users)
    )


@pytest.mark.parametrize(
    ("alike", "kinds"), [(1, 1), (1, 2), (1, 4), (300, 1), (300, 2), (300, 4)]
)
def test_identical_users_share_a_segment_and_outliers_get_their_own(
    spark, tmp_path, alike, kinds
):
    token_counts = [1] * alike + [2, 3, 2**31 - 1][: kinds - 1]
    created_at = at("2026-01-01")
    extracts_dir = deliver(
        tmp_path,
        chat_conversations=[
            {"id": f"c{n}", "user_id": f"u{n}", "created_at": created_at}
            for n in range(len(token_counts))
        ],
        chat_messages=[
            {
                "id": f"m{n}",
                "conversation_id": f"c{n}",
                "created_at": created_at,
                "prompt_tokens": tokens,
            }
            for n, tokens in enumerate(token_counts)
        ],
    )
    segments_df = (
        user_usage_segments(spark, extracts_dir)
        .select("segment", "avg_tokens")
        .distinct()
    )
    assert [segment for segment, _ in sorted_rows(segments_df)] == list(range(kinds))
