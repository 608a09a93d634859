"""Fixtures that exercise the large-table code paths with small inputs."""

from collections.abc import Iterator

import pytest
from hypothesis import settings

from fieldmeter.llm import joins
from fieldmeter.session import session_options

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def without_automatic_broadcasts(spark) -> Iterator[None]:
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def as_if_large(spark, without_automatic_broadcasts, monkeypatch) -> Iterator[None]:
    """Disable lookup broadcasts and AQE partition coalescing, and lower the threshold for skewed keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 2)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_scale(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
