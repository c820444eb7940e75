"""Tests for SCD Type 2 history against a row-by-row reference implementation."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tallymart.functions.times import DAY
from tallymart.operators.history import OPEN_END_DATE, Type2History
from tallymart.plans.dimensions import build_dim_models
from tallymart.sources.schemas import SCHEMAS
from tests.support import (
    LARGE_INPUT_SETTINGS,
    at,
    make_df,
    sorted_rows,
    make_isolated_session,
)

SNAPSHOTS_SCHEMA = (
    "snapshot_date date, key string, a int, b int, note int, effective_start_date date"
)
STORED_COLUMNS = (
    "sk",
    "key",
    "a",
    "b",
    "note",
    "effective_start_date",
    "effective_end_date",
    "is_current",
)

days = st.dates(date(2025, 1, 1), date(2025, 1, 8))
values = st.sampled_from([None, 1, 2])
histories = st.dictionaries(
    st.tuples(days, st.sampled_from("kKxyz")),
    st.tuples(values, values, values, days),
    min_size=15,
).map(lambda rows: [(*key, *rest) for key, rest in rows.items()])


def reference_history(snapshots, null_is_change):
    def has_changed(old, new):
        return old != new and (null_is_change or None not in (old, new))

    versions, current_by_key = [], {}
    for _, key, a, b, note, start in sorted(snapshots, key=lambda row: row[:2]):
        existing = current_by_key.get(key)
        if existing and not (
            has_changed(existing[2], a) or has_changed(existing[3], b)
        ):
            continue
        if existing:
            existing[-2:] = start - DAY, 0
        current_by_key[key] = [
            len(versions) + 1,
            key,
            a,
            b,
            note,
            start,
            OPEN_END_DATE,
            1,
        ]
        versions.append(current_by_key[key])
    return [tuple(version) for version in versions]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    snapshots=histories,
    cut=days,
    null_is_change=st.booleans(),
    as_if_large=st.booleans(),
)
def test_build_then_merge_matches_reference_implementation(
    spark, snapshots, cut, null_is_change, as_if_large
):
    session = make_isolated_session(spark, LARGE_INPUT_SETTINGS if as_if_large else {})
    scd2 = Type2History(key="key", tracked=["a", "b"], null_is_change=null_is_change)
    initial_rows = [row for row in snapshots if row[0] <= cut]
    initial_history = (
        scd2.build(make_df(session, SNAPSHOTS_SCHEMA, initial_rows * 2), "sk")
        .select(*STORED_COLUMNS)
        .toArrow()
    )
    assert sorted_rows(initial_history) == reference_history(
        initial_rows, null_is_change
    )

    # Include the cutoff date's snapshot again to simulate a rerun of the nightly load.
    incremental_df = make_df(
        session, SNAPSHOTS_SCHEMA, [row for row in snapshots if row[0] >= cut]
    )
    merged_df = scd2.merge(
        session.createDataFrame(initial_history), incremental_df, "sk"
    )
    assert sorted_rows(merged_df) == reference_history(snapshots, null_is_change)


def test_price_after_null_is_compared_with_stored_price(spark):
    prices = [1, None, 1, None, 2]
    rows = [
        (date(2025, 1, n), "k", a, 0, n, date(2025, 1, n))
        for n, a in enumerate(prices, 1)
    ]
    versions_df = Type2History(key="key", tracked=["a", "b"]).versions(
        make_df(spark, SNAPSHOTS_SCHEMA, rows)
    )
    assert sorted_rows(
        versions_df.select("version_no", "note", "effective_end_date")
    ) == [
        (1, 1, date(2025, 1, 4)),
        (2, 5, OPEN_END_DATE),
    ]


def test_long_history_creates_one_version_per_daily_change(spark):
    date_expr = "date_add(DATE '1925-01-01', int(id))"
    num_days = 36_500
    snapshots_df = spark.range(num_days).selectExpr(
        f"{date_expr} AS snapshot_date",
        f"{date_expr} AS effective_start_date",
        "'k' AS key",
        "id AS a",
    )
    versions_df = Type2History(key="key", tracked=["a"]).versions(snapshots_df)
    assert (
        versions_df.where("effective_end_date = effective_start_date").count()
        == num_days - 1
    )


def test_build_dim_models_rejects_null_model_id(spark):
    null_id_row = (
        None,
        date(2025, 1, 1),
        None,
        None,
        None,
        None,
        at("2025-01-01"),
        None,
    )
    snapshots_df = make_df(spark, SCHEMAS["model_snapshots"].toDDL(), [null_id_row])
    with pytest.raises(SparkRuntimeException, match="model_id must not be null"):
        build_dim_models(snapshots_df).collect()
