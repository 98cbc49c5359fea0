"""Tests for scratch directory configuration, scoped cleanup, and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse import scratch
from tallyhouse.session import run_concurrently


def make_fake_session(master, checkpoint_dir=None):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_session_checkpoint_dir():
    session = make_fake_session("yarn", "hdfs:///shared/")
    assert scratch.new_scratch_path(session, "step").startswith("hdfs:///shared/step-")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_session("yarn"))


def test_temporary_steps_cleans_up_only_tables_created_in_scope(spark):
    def write_scratch_file():
        return Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with scratch.temporary_steps(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_concurrent_actions_do_not_share_job_properties(spark):
    sc = spark.sparkContext

    def run_with_label(label):
        sc.setLocalProperty("label", label)
        spark.range(5).count()
        return sc.getLocalProperty("label")

    assert run_concurrently(
        spark, lambda: run_with_label("a"), lambda: run_with_label("b")
    ) == ["a", "b"]
