"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results reused by multiple downstream steps are staged there as Parquet. Unlike cached blocks, they
survive executor loss, support column pruning in later scans, and give the planner accurate sizes
when it decides whether to broadcast them.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmeter import filesystem
from fieldmeter.functions.columns import alias_columns
from fieldmeter.session import session_options

MAX_LOCAL_ROWS = 10_000

_scratch_scope: ContextVar[list[tuple[Any, Any]] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="fieldmeter-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when its ``scratch_scope`` or the application exits."""
    path = f"{get_checkpoint_dir(spark)}/fieldmeter-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    scratch_dirs = _scratch_scope.get()
    if scratch_dirs is not None:
        scratch_dirs.append((fs, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    Jobs that write their own outputs run in a scope so that long-running applications do not
    accumulate intermediate results. DataFrames built inside the block must not be used after it exits.
    """
    scratch_dirs = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for fs, hadoop_path in scratch_dirs:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "stage")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(path))


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Observe global aggregates and the row count ``n_rows`` on a DataFrame that is about to be written.

    This avoids an extra scan. The write tasks collect the metrics, and Spark counts only one attempt per task.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *alias_columns({"n_rows": F.count("*"), **aggregates})
        ),
        observation,
    )


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and return the staged DataFrame with the metrics from ``observe_metrics``."""
    rows, observation = observe_metrics(rows, **aggregates)
    return stage(rows), observation.get


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame that is usually small, such as statistics per reading type.

    The result is a local DataFrame if it has at most ``MAX_LOCAL_ROWS`` rows and is staged
    otherwise. Either way it is computed once and its size is known, so joins broadcast it only if
    it is actually small.
    """
    spark = summary.sparkSession
    with session_options(
        spark, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    ):
        summary.persist()
    try:
        head = summary.limit(MAX_LOCAL_ROWS + 1).toArrow()
        return (
            stage(summary)
            if head.num_rows > MAX_LOCAL_ROWS
            else spark.createDataFrame(head, summary.schema)
        )
    finally:
        summary.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
