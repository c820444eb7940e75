"""Every job that the command line offers."""

from __future__ import annotations

from tallymart.learning import churn, demand, plan_mix, segments
from tallymart.plans import (
    changes,
    deploy,
    executive,
    incremental,
    ingest,
    inspection,
    loads,
    nightly,
    price_history,
    staging,
)
from tallymart.quality import mart_checks, message_checks, scorecard, source_checks
from tallymart.reports import (
    conversations,
    cost,
    engagement,
    errors,
    estimates,
    feedback,
    load_health,
    star,
    subscriptions,
)
from tallymart.streaming import (
    alerts,
    events,
    evolving,
    landing,
    quotas,
    reviews,
    sessions,
    spend,
    tiles,
    traffic,
)

# Functions of a session and a source that run to their end and return a DataFrame.
JOBS = (
    nightly.daily_batch_run,
    ingest.ingest_raw_snapshot,
    staging.stage_messages,
    staging.stage_source_tables,
    deploy.initial_mart_build,
    deploy.dim_models_baseline,
    loads.load_dim_date,
    loads.load_dim_models,
    loads.load_dim_users,
    loads.load_fact_messages,
    executive.refresh_executive_report,
    incremental.stable_user_keys,
    incremental.incremental_fact_refresh,
    incremental.incremental_nightly_run,
    price_history.replay_model_snapshots,
    price_history.dim_models_null_aware,
    price_history.price_messages_whole_day,
    changes.merge_message_changes,
    changes.subscription_history,
    changes.conform_feed_messages,
    changes.replay_quarantine,
    inspection.consistent_messages,
    inspection.message_owners,
    inspection.latest_message_review,
    inspection.latest_subscription,
    inspection.latest_app_review,
    scorecard.quality_scorecard,
    source_checks.check_freshness,
    source_checks.check_required_columns,
    source_checks.check_source_references,
    source_checks.check_value_domains,
    source_checks.check_text_lengths,
    source_checks.check_subscription_terms,
    source_checks.check_context_window,
    mart_checks.check_duplicate_keys,
    mart_checks.check_mart_references,
    mart_checks.check_model_versions,
    message_checks.rejected_messages,
    message_checks.unpriced_messages,
    message_checks.reconcile_stream_batch,
    star.star_view,
    star.star_report,
    cost.total_token_cost,
    cost.cumulative_token_cost,
    cost.top_spending_users,
    cost.price_change_impact,
    cost.model_efficiency,
    cost.model_ledger,
    errors.daily_error_rate,
    errors.error_distribution,
    errors.error_incidents,
    engagement.daily_active_users,
    engagement.rolling_active_users,
    engagement.user_retention,
    engagement.adoption_funnel,
    conversations.conversation_summary,
    feedback.feedback_summary,
    feedback.app_rating_by_plan,
    subscriptions.subscription_churn,
    subscriptions.daily_active_subscribers,
    subscriptions.plan_transitions,
    subscriptions.paid_coverage_spells,
    subscriptions.token_quota_usage,
    subscriptions.usage_by_plan_in_force,
    load_health.audit_run_history,
    load_health.audit_failure_alerts,
    estimates.approx_active_users,
    estimates.approx_rolling_active_users,
    estimates.approx_token_percentiles,
    estimates.approx_heavy_conversations,
    plan_mix.plan_mix_projection,
    churn.churn_risk_scores,
    demand.token_demand_forecast,
    segments.user_usage_segments,
    tiles.dashboard,
    tiles.tile_recent_messages,
    tiles.tile_recent_errors,
    tiles.tile_new_users,
    tiles.tile_paid_subscriptions,
    tiles.tile_user_trend,
    tiles.tile_user_trend_hourly,
    events.feed_dashboard,
    landing.stream_late_changes,
    landing.stream_schema_drift,
    alerts.stream_error_alerts,
    alerts.stream_sliding_error_alerts,
    traffic.stream_message_throughput,
    traffic.stream_usage_spikes,
    traffic.stream_signup_trend,
    traffic.stream_active_sessions,
    sessions.stream_user_sessions,
    spend.stream_token_spend,
    quotas.stream_quota_alerts,
    reviews.stream_review_match,
)

# Streaming jobs that can be left running. Typed events come first, as others may follow them.
STREAMING_JOBS = (
    events.TypedEvents,
    evolving.EvolvingEvents,
    landing.FeedLanding,
    landing.FeedFields,
    landing.DeduplicatedChanges,
    landing.InsertRouter,
    landing.CurrentSubscriptions,
    tiles.LiveDashboard,
    tiles.LiveUserTrend,
    alerts.ErrorAlerts,
    alerts.SlidingErrorAlerts,
    traffic.Throughput,
    traffic.UsageSpikes,
    traffic.SignupTrend,
    traffic.ActiveConversations,
    sessions.UserSessions,
    spend.TokenSpend,
    quotas.QuotaAlerts,
    reviews.ReviewMatches,
)
