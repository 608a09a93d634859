"""Tests for intermediate results, session options and settings."""

from pathlib import Path
from types import SimpleNamespace
from zoneinfo import ZoneInfoNotFoundError

import pytest
from pyspark.sql import functions as F

from fieldmeter import filesystem, workspace
from fieldmeter.config import Calibration, Range, Settings
from fieldmeter.session import session_options
from tests.support import counted_rows, to_multiset


def make_fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_is_resolved_from_session():
    assert (
        workspace.get_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(workspace.get_checkpoint_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_fake_session("yarn"))


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = workspace.scratch_folder(spark, "outer")
    with workspace.scratch_scope():
        inner_dir = workspace.scratch_folder(spark, "inner")
        assert filesystem.exists(spark, inner_dir)
    assert not filesystem.exists(spark, inner_dir)
    assert filesystem.exists(spark, outer_dir)


def test_large_summary_is_staged_instead_of_collected(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_LOCAL_ROWS", 5)
    small_df = workspace.materialize_summary(spark.range(5))
    large_df = workspace.materialize_summary(spark.range(6))
    assert not small_df.inputFiles()
    assert large_df.inputFiles()
    assert to_multiset(large_df) == to_multiset(spark.range(6))


def test_large_summary_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_LOCAL_ROWS", 5)
    with counted_rows(spark) as row_counts:
        workspace.materialize_summary(spark.range(100).groupBy(-F.col("id")).count())
    assert row_counts["shuffled"] < 200


def test_session_options_are_restored_after_exception(spark):
    options = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.legacy.parquet.nanosAsLong": "true",
    }
    original_values = [spark.conf.get(name) for name in options]
    with pytest.raises(ZeroDivisionError), session_options(spark, options):
        assert [spark.conf.get(name) for name in options] == list(options.values())
        raise ZeroDivisionError
    assert [spark.conf.get(name) for name in options] == original_values


def test_settings_are_parsed_and_validated():
    config = {
        "calibration": {"wind": {"multiplier": 2, "offset": 1}},
        "flag_ranges": {"wind": {"lo": 0, "hi": None}},
    }
    settings = Settings.from_dict(config)
    assert (settings.calibration, settings.flag_ranges) == (
        {"wind": Calibration(2, 1)},
        {"wind": Range(0, None)},
    )
    with pytest.raises(ZoneInfoNotFoundError):
        Settings(input_zone="Europe/Atlantis")
    with pytest.raises(ValueError, match="test_fraction"):
        Settings(test_fraction=20)
