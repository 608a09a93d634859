"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

import json
import re
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Spark's placeholder for null partition values, and the characters it escapes in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]"""

_GLOB_METACHARS = re.compile(r"[\\{}\[\]*?]")


@cache
def _jvm_class(context: SparkContext, name: str) -> Any:
    return getattr(context._jvm, name)


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _jvm_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if ``path`` is not on the local file system."""
    fs, hadoop_path = resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return _GLOB_METACHARS.sub(r"\\\g<0>", path)


def partition_dir_name(column: str, value: str | None) -> str:
    """Return the partition directory name that Spark writes for this column and value."""
    escaped = re.sub(
        PARTITION_ESCAPE_PATTERN,
        lambda match: f"%{ord(match.group()):02X}",
        value or NULL_PARTITION,
    )
    return f"{column}={escaped}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def _get_sorted_names(spark: SparkSession, statuses: Any) -> list[str]:
    """Return the sorted names in a listing, fetched as one string to avoid per-entry Py4J calls."""
    paths = _jvm_class(spark.sparkContext, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    joined = (
        _jvm_class(spark.sparkContext, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those that Spark's readers treat as hidden."""
    fs, hadoop_path = resolve_path(spark, directory)
    return [
        name
        for name in _get_sorted_names(spark, fs.listStatus(hadoop_path))
        if not name.startswith(("_", "."))
    ]


def glob_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted entry names matching the glob ``pattern``, or an empty list if ``directory`` is missing."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = _jvm_class(spark.sparkContext, "org.apache.hadoop.fs.GlobFilter")(
        pattern
    )
    return _get_sorted_names(spark, fs.listStatus(hadoop_path, glob_filter))


def check_replaceable(spark: SparkSession, path: str, prefix: str) -> None:
    """Raise if any non-hidden entry in ``path`` lacks ``prefix``, to avoid overwriting unrelated data."""
    unexpected = (
        [name for name in list_names(spark, path) if not name.startswith(prefix)]
        if exists(spark, path)
        else []
    )
    if unexpected:
        raise FileExistsError(
            f"will not replace {path}: {unexpected[0]!r} is not part of an earlier output"
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories as needed. The target must not exist."""
    fs, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_path(spark, source)[1], target_path
    ):
        raise OSError(
            f"could not move {source} to {target}; is another writer running?"
        )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    source_fs, source_path = resolve_path(spark, source)
    target_fs, target_path = resolve_path(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path, True),
        spark._jsc.hadoopConfiguration(),
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    write_bytes(spark, path, json.dumps(record, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(read_bytes(spark, path))


def write_json_atomic(spark: SparkSession, path: str, record: dict) -> None:
    """Create a new JSON file by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.draft"
    write_json(spark, temp_path, record)
    move(spark, temp_path, path)
