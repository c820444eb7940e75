"""Tests for the shared checkpoint folder, scoped session settings and concurrent jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tallymart.session import run_concurrently, session_settings, get_shared_folder
from tallymart.sources.warehouse import Warehouse


def make_fake_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {})[0])


def test_default_warehouse_roots_are_unique_within_shared_folder(spark):
    first_root = Warehouse(spark).root
    second_root = Warehouse(spark).root
    assert first_root != second_root and first_root.startswith(get_shared_folder(spark))


def test_warehouse_rejects_empty_root(spark):
    with pytest.raises(ValueError, match="empty"):
        Warehouse(spark, "")


def test_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": 17, "spark.tallymart.unset": "x"}
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "17"
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_settings


def test_job_failure_is_raised_after_other_jobs_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
