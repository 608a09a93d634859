"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldmeter import filesystem
from fieldmeter.llm.arrays import slice_by_bytes
from fieldmeter.llm.documents import sanitize_text
from fieldmeter.session import get_task_count
from fieldmeter.workspace import scratch_folder

# Small enough that the intermediate arrays for one slice of texts fit in the CPU cache.
SLICE_BYTES = 1 << 20

# Spark and Python each hold several off-heap copies of an Arrow batch, so the default batch size of
# 64 MB can use several hundred MB per task.
BATCH_BYTES = 8 << 20
_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

WEIGHTS_SCHEMA = "weighted binary"

_FIXED_POINT_SCALE = 2.0**48
_FAN_IN = 16

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, and cap the Arrow batch size if it is unset."""
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, str(BATCH_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Create the file outside the caller's scratch scope, because executors added later also need to fetch it.
    path = f"{Context().run(scratch_folder, spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, passing it size-bounded slices with no nulls."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, slice_by_bytes(batches, slice_bytes))
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or the optimizer may copy it into a filter and evaluate it twice per row.
    return process_texts.asNondeterministic()(sanitize_text())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``mapInArrow`` after making this package available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def serialize_weights(weights: np.ndarray, fraction: float) -> pa.RecordBatch:
    """Serialize a model trained on a ``fraction`` of all examples as one ``WEIGHTS_SCHEMA`` row.

    The row holds the weights scaled by the fraction, followed by the fraction itself. Values are fixed-point
    so that their sum does not depend on the order in which tasks finish or are retried.
    """
    weighted = np.rint(
        np.append(weights, 1.0) * (fraction * _FIXED_POINT_SCALE)
    ).astype(np.int64)
    return pa.record_batch({"weighted": [weighted.tobytes()]})


def average_weights(models: DataFrame) -> np.ndarray | None:
    """Average the per-task models, weighted by their fraction of examples. Return None if there are no models.

    Uses tree aggregation on the executors, so only the top level is collected to the driver.
    """
    n_partitions = get_task_count(models.sparkSession)
    while True:
        n_partitions = -(-n_partitions // _FAN_IN)
        models = map_partitions(
            models.repartition(n_partitions), _sum_partition_weights, WEIGHTS_SCHEMA
        )
        if n_partitions <= _FAN_IN:
            break
    total = _total(models.toArrow().to_batches())
    return (total[:-1] / total[-1]).astype(np.float32) if np.ndim(total) else None


def _total(batches: Iterable[pa.RecordBatch]) -> np.ndarray | int:
    return sum(
        np.frombuffer(model.as_buffer(), np.int64)
        for batch in batches
        for model in batch["weighted"]
    )


def _sum_partition_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if np.ndim(total := _total(batches)):
        yield pa.record_batch({"weighted": [total.tobytes()]})
