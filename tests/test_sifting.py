"""Sifted joins and `distinct` give the rows of the plain ones, and shuffle far less."""

from __future__ import annotations

import pytest

from tallymart.operators import sifting
from tallymart.operators.sifting import (
    distinct_rows,
    split_by_bloom_filter,
    bloom_semi_join,
    bloom_anti_join,
)
from tests.support import make_df, sorted_rows, measure_shuffle_bytes


@pytest.mark.parametrize("is_full", [False, True])
def test_results_are_exact_even_where_the_filter_is_full(
    any_size, monkeypatch, is_full
):
    if is_full:
        monkeypatch.setattr(sifting, "_BLOCKS", 1)
    odd = [(None, "a"), (None, "a"), (None, "b"), (3, "a"), (4, "a"), (4, None)]
    rows = make_df(
        any_size, "id long, note string", [(n, "a") for n in range(600)] + odd
    )
    keys = make_df(any_size, "id int", [(n,) for n in (None, 3, *range(0, 900, 3))])
    assert sorted_rows(bloom_semi_join(rows, keys, "id")) == sorted_rows(
        rows.join(keys, "id", "semi")
    )
    assert sorted_rows(bloom_anti_join(rows, keys, "id")) == sorted_rows(
        rows.join(keys, "id", "anti")
    )
    assert sorted_rows(distinct_rows(rows, "id")) == sorted_rows(rows.distinct())
    doubtful, others = split_by_bloom_filter(rows, "id", keys)
    assert (
        sorted_rows(doubtful.union(others)) == sorted_rows(rows)
        and others.join(keys, "id").isEmpty()
    )


def test_dropping_some_keys_does_not_shuffle_the_other_rows(large, tmp_path):
    rows, keys = (
        large.range(0, 50_000, n).selectExpr("md5(string(id)) AS id") for n in (1, 50)
    )
    sifted = measure_shuffle_bytes(
        large, lambda: bloom_anti_join(rows, keys, "id").toArrow(), tmp_path / "a"
    )
    assert (
        sifted
        < measure_shuffle_bytes(
            large, rows.join(keys, "id", "anti").toArrow, tmp_path / "b"
        )
        / 5
    )
