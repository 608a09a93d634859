"""Helpers for building test data and comparing results."""

import io
import math
import random
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmeter.schema import READING_SCHEMA
from fieldmeter.workspace import create_local_df

NAN = math.nan
START = datetime(2025, 3, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed at a specific point."""


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(days, **timedelta_kwargs)


def make_readings_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, READING_SCHEMA)


def make_series_rows(
    values: Sequence, reading_type: str = "light", step: timedelta = timedelta(hours=1)
) -> list[tuple]:
    """Build evenly spaced readings for a single sensor from the given values."""
    return [
        ("a", START + index * step, reading_type, value, 50.0)
        for index, value in enumerate(values)
    ]


def generate_skewed_rows(n_rows: int, seed: int = 0) -> list[tuple]:
    """Generate synthetic readings with a hot series, a hot timestamp, a heavily duplicated row and invalid values."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        sensor_id = rng.choices(
            ["hot", "007", "7", "", "a/b=c:%41 ", "é"], [20, 3, 2, 1, 1, 1]
        )[0]
        reading_type = rng.choices(
            ["temperature", "humidity", "light", "None", "Temperature"],
            [16, 3, 2, 1, 1],
        )[0]
        ts = rng.choices(
            [at(rng.uniform(0, 20)), at(rng.randrange(20)), at(8, hours=2.5)], [6, 1, 2]
        )[0]
        value = rng.choices(
            [round(rng.gauss(70, 20), 2), -999.0, 5000.0, math.inf, NAN],
            [100, 1, 1, 1, 1],
        )[0]
        battery = rng.choices(
            [round(rng.uniform(-5, 105), 1), NAN, -math.inf], [100, 1, 1]
        )[0]
        rows.append(
            tuple(
                None if rng.random() < 0.02 else field
                for field in (sensor_id, ts, reading_type, value, battery)
            )
        )
    rows += [("hot", at(3), "temperature", 60.0, 40.0)] * (n_rows // 2)
    rng.shuffle(rows)
    return rows


def make_arrow_table(
    rows: Sequence[Sequence], schema: StructType = READING_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def write_file(
    path: Path, rows: Sequence[Sequence], schema: StructType = READING_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def to_multiset(rows: DataFrame | Sequence[Sequence]) -> Counter:
    """Count the occurrences of each row, normalizing NaN values so they compare equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def collect_column(rows: DataFrame, column: str, order: str = "timestamp") -> list:
    return [row[column] for row in sorted(rows.collect(), key=lambda row: row[order])]


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read``, ``shuffled`` and ``written`` by Spark jobs in the block. Populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        try:
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In long sessions Spark evicts skipped stages first, even recent ones. They processed no rows.
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
            continue
        totals.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Record the task count of each stage started in the block, including streaming stages. Populated on exit."""
    sc, task_counts = spark.sparkContext, []
    first_stage_id = sc._jsc.sc().dagScheduler().nextStageId()
    yield task_counts
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc._jsc.sc().dagScheduler().nextStageId())
    task_counts += [
        stage.numTasks
        for stage in map(sc.statusTracker().getStageInfo, stage_ids)
        if stage
    ]


def make_small_uploads(n_files: int) -> list[tuple[str, bytes]]:
    """Return (filename, content) pairs for synthetic uploads, each with one reading from a distinct sensor."""
    buffers = [io.BytesIO() for _ in range(n_files)]
    for index, buffer in enumerate(buffers):
        pq.write_table(
            make_arrow_table([(f"s{index}", at(), "light", 1.0, 50.0)]), buffer
        )
    return [
        (f"{index}.parquet", buffer.getvalue()) for index, buffer in enumerate(buffers)
    ]


def run_sql(
    statement: str, data_dir: str | Path | None = None, **tables: pa.Table
) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and the given Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timezone-aware timestamps to microsecond UTC and sort by float columns last to tolerate rounding error."""
    types = [
        pa.timestamp("us", "UTC") if getattr(dtype, "tz", None) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to about eight digits."""
    actual = _normalize_table(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"
