"""Batch and streaming readers for the landing directory where gateways deliver their daily files.

Each directory entry is one delivery: a single file, or a directory of part files for larger
deliveries. Such a directory may be named ``file_name=<name>``, as in Spark's partitioned output.
Deliveries may be grouped into directories named ``arrival=<anything>``.
"""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple
from urllib import parse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldmeter import filesystem
from fieldmeter.functions.times import from_epoch_micros
from fieldmeter.operators.cleaning import nan_as_null
from fieldmeter.schema import READING_SCHEMA, READING_WITH_ARRIVAL_SCHEMA
from fieldmeter.session import session_options
from fieldmeter.sources.uploads import (
    Uploads,
    audit_files,
    list_empty_files,
    decode,
    list_hidden_files,
    percent_decode,
)
from fieldmeter.workspace import create_local_df, stage

GROUP_COLUMN = "arrival"

AUDIT_DDL = "file_name string, status string, n_rows bigint, detail string"

# Maximum number of files to exclude from the native Parquet scan. Above this, the validation tasks decode all rows.
MAX_EXCLUDED_FILES = 10_000

# Estimated cost in bytes of opening a file, used when packing files into scan partitions.
FILE_COST_BYTES = 128 * 1024

_FOLDER_PREFIX = "file_name="
_DATE_IN_NAME = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def with_file_name(
    scan: DataFrame, folder: str, path_column: str = "_metadata.file_path"
) -> DataFrame:
    """Prepend a ``file_name`` column to a file scan, identifying the delivery in ``folder`` each row came from."""
    fs, hadoop_path = filesystem.resolve_path(scan.sparkSession, folder)
    if fs.isFile(hadoop_path):
        hadoop_path = fs.makeQualified(hadoop_path).getParent()
    root = fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/") + "/"
    entry = F.col("_entry")
    unescaped = percent_decode(F.substr(entry, F.lit(len(_FOLDER_PREFIX) + 1)))
    is_unnamed = entry == filesystem.partition_dir_name("file_name", "")
    file_name = (
        F.when(is_unnamed, "")
        .when(entry.startswith(_FOLDER_PREFIX), unescaped)
        .otherwise(entry)
    )
    return (
        scan.withColumn(
            "_entry",
            F.substr(path_column, F.instr(path_column, root) + F.length(F.lit(root))),
        )
        .withColumn(
            "_entry",
            F.split_part(
                entry, F.lit("/"), entry.startswith(f"{GROUP_COLUMN}=").cast("int") + 1
            ),
        )
        .withColumn("_entry", percent_decode(entry))
        .select(file_name.alias("file_name"), *scan.columns)
    )


def _modified_at() -> Column:
    return from_epoch_micros(F.unix_micros("_metadata.file_modification_time"))


def file_date() -> Column:
    """Extract the date from ``file_name`` using the same rule as ``DailyFile.day``."""
    return F.regexp_extract("file_name", _DATE_IN_NAME, 0).try_cast("date")


class DailyFile(NamedTuple):
    """One delivery in an inbox: a file or a directory of part files."""

    name: str
    path: str

    @property
    def day(self) -> date | None:
        """The first ``YYYY-MM-DD`` in the name as a date, or None if it is missing or invalid."""
        match = re.search(_DATE_IN_NAME, self.name)
        try:
            return date.fromisoformat(match.group()) if match else None
        except ValueError:
            return None


class InboxReadResult(NamedTuple):
    """The ``rows`` read from an inbox and the per-file ``audit``, which is None for a trusted inbox."""

    rows: DataFrame
    audit: DataFrame | None


@dataclass(frozen=True)
class Inbox:
    """A Parquet landing directory with a declared schema. Reads add ``file_name`` and convert NaN to null.

    Each file is first validated by reading it in full, so it must fit in one task's memory. Corrupt files yield
    no rows, and files with different columns, types or timestamp units are aligned to the schema. Neither affects
    other files. Set ``trusted`` to skip validation for files known to match the schema, such as Spark output.

    ``files_per_batch`` limits the number of files per streaming micro-batch. With
    ``READING_WITH_ARRIVAL_SCHEMA``, a missing ``arrived_at`` defaults to the file's modification time.
    """

    path: str
    schema: StructType = field(default_factory=lambda: READING_SCHEMA)
    trusted: bool = False
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if not self.trusted and not set(self.schema) <= set(
            READING_WITH_ARRIVAL_SCHEMA
        ):
            raise ValueError(
                "only the reading columns and arrived_at can be checked; other schemas must be trusted"
            )

    def packed_scans(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Temporarily configure Spark to list or read many small files per task instead of only a few."""
        options = {
            "spark.sql.files.openCostInBytes": str(FILE_COST_BYTES),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        }
        return session_options(spark, options)

    def files(self, spark: SparkSession) -> list[DailyFile]:
        """List the deliveries without opening any files."""
        deliveries = []
        for entry in filesystem.list_names(spark, self.path):
            path = f"{self.path}/{entry}"
            if entry.startswith(f"{GROUP_COLUMN}="):
                deliveries += Inbox(path).files(spark)
            elif entry.startswith(_FOLDER_PREFIX):
                deliveries.append(
                    DailyFile(parse.unquote(entry.removeprefix(_FOLDER_PREFIX)), path)
                )
            else:
                deliveries.append(DailyFile(entry, path))
        return deliveries

    def read(
        self, spark: SparkSession, files: Sequence[DailyFile] | None = None
    ) -> DataFrame:
        """Read the given deliveries, or the whole inbox if ``files`` is None."""
        return self.open(spark, files).rows

    def open(
        self, spark: SparkSession, files: Sequence[DailyFile] | None = None
    ) -> InboxReadResult:
        """Like ``read``, but also return the audit. Valid files that need no conversion use the native Parquet scan."""
        paths = [self.path] if files is None else [file.path for file in files]
        if not paths:
            audit = None if self.trusted else create_local_df(spark, [], AUDIT_DDL)
            return InboxReadResult(
                create_local_df(spark, [], f"file_name string, {self.schema.toDDL()}"),
                audit,
            )
        # Create this scan first so that its file listing cannot include files that arrive after validation.
        paths = list(map(filesystem.escape_glob, paths))
        scan = spark.read.load(paths, "parquet", self.schema, recursiveFileLookup=True)
        if self.trusted:
            return InboxReadResult(self._finish(scan), None)

        binary_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        with self.packed_scans(spark):
            uploads = Uploads.of(
                stage(decode(self._contents(binary_df), skip_scannable=True)),
                self.schema.names,
            )
        audit = self._audit(uploads.files).unionByName(
            self._audit_unopened(binary_df, with_hidden=files is None)
        )
        excluded_files = (
            uploads.files.filter(~F.col("is_scannable"))
            .select("path")
            .limit(MAX_EXCLUDED_FILES + 1)
            .collect()
        )
        if len(excluded_files) > MAX_EXCLUDED_FILES:
            return InboxReadResult(
                Uploads.of(decode(self._contents(binary_df)), self.schema.names).rows,
                audit,
            )
        valid_df = scan.filter(
            ~F.col("_metadata.file_path").isin([row.path for row in excluded_files])
        )
        return InboxReadResult(self._finish(valid_df).unionByName(uploads.rows), audit)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream rows from deliveries as they arrive, reading each file once."""
        if self.trusted:
            return self._finish(self._watch(spark, "parquet", self.schema))
        return Uploads.of(
            decode(self._contents(self._watch_bytes(spark))), self.schema.names
        ).rows

    def stream_audit(self, spark: SparkSession) -> DataFrame:
        """Stream an audit record for each new file. Hidden and empty files are skipped; see ``audit_unopened``."""
        return self._audit(
            Uploads.of(
                decode(self._contents(self._watch_bytes(spark)), skip_scannable=True)
            ).files
        )

    def audit_unopened(self, spark: SparkSession) -> DataFrame:
        """Audit the hidden and zero-byte files that Spark's file scans skip."""
        binary_df = spark.read.load(
            filesystem.escape_glob(self.path), "binaryFile", recursiveFileLookup=True
        )
        return self._audit_unopened(binary_df, with_hidden=True)

    def _audit_unopened(self, binary_df: DataFrame, with_hidden: bool) -> DataFrame:
        files = with_file_name(list_empty_files(binary_df), self.path, "path").select(
            "file_name", F.lit(b"").alias("content")
        )
        if with_hidden:
            files = files.unionByName(
                list_hidden_files(binary_df.sparkSession, self.path)
            )
        return self._audit(Uploads.of(decode(files)).files)

    def _audit(self, files: DataFrame) -> DataFrame:
        """Audit ``files``, ignoring the optional ``arrived_at`` column when checking for schema mismatches."""
        audited_columns = F.filter(
            "columns", lambda column: column["name"] != "arrived_at"
        )
        return audit_files(files.withColumn("columns", audited_columns))

    def _watch(
        self, spark: SparkSession, source: str, schema: StructType | str
    ) -> DataFrame:
        # By default, Spark ignores files modified more than a week before the newest file.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        return spark.readStream.load(
            filesystem.escape_glob(self.path), source, schema, **options
        )

    def _watch_bytes(self, spark: SparkSession) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self._watch(spark, "binaryFile", schema)

    def _contents(self, binary_df: DataFrame) -> DataFrame:
        files = binary_df.select(
            F.col("_metadata.file_path").alias("path"),
            _modified_at().alias("arrived_at"),
            "content",
        )
        return with_file_name(files, self.path, "path")

    def _finish(self, scan: DataFrame) -> DataFrame:
        if "arrived_at" in self.schema.names:
            scan = scan.withColumn(
                "arrived_at", F.coalesce("arrived_at", _modified_at())
            )
        return nan_as_null(with_file_name(scan, self.path))
