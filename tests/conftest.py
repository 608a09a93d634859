"""Shared fixtures. ``TEST_DATA_DIR`` must name the folder that holds sf0.001, sf0.01 and sf0.1."""

import math
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from fieldmeter.operators import blocks
from fieldmeter.session import build_session
from fieldmeter.sources.commit_log import CommitLog
from tests.fleet import write_edge_case_fleet, write_tables
from tests.support import SimulatedCrash


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a time zone with DST to expose any dependence on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "2g",
            # The suite runs thousands of tiny jobs, so compilation time dominates execution time.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
        }
    )
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    """Lower the block thresholds so that groups in small test tables are split into blocks."""
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 30)
    monkeypatch.setattr(blocks, "SAMPLES_PER_BLOCK", 10)


@pytest.fixture
def despite_stops(monkeypatch) -> Callable[..., object]:
    """Crash each commit's first attempt after its rows are written; return a runner that retries a job to completion.

    Jobs that retry under new commit ids, as stores do, must set ``max_stops`` to avoid retrying forever.
    """
    original_commit, crashed_commits, crash_limit = CommitLog.commit, set(), math.inf

    def crash_on_first_attempt(log: CommitLog, commit_id: int, record: dict) -> None:
        if (log.folder, commit_id) not in crashed_commits and len(
            crashed_commits
        ) < crash_limit:
            crashed_commits.add((log.folder, commit_id))
            raise SimulatedCrash
        original_commit(log, commit_id, record)

    def run_with_retries(
        job: Callable[[], object], max_stops: float = math.inf
    ) -> object:
        nonlocal crash_limit
        crash_limit = len(crashed_commits) + max_stops
        while True:
            n_previous_crashes = len(crashed_commits)
            try:
                return job()
            except (SimulatedCrash, StreamingQueryException):
                if len(crashed_commits) == n_previous_crashes:
                    raise

    monkeypatch.setattr(CommitLog, "commit", crash_on_first_attempt)
    return run_with_retries
