"""Read uncompressed or gzipped WARC files as one row per record."""

import gzip
import io
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldmeter.filesystem import escape_glob
from fieldmeter.llm.tasks import map_partitions
from fieldmeter.llm.warc import BLANK_LINE

_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 64


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of WARC files into a ``record`` column of raw bytes for ``Archive.store_records``.

    Each task loads one raw file, which Spark limits to 2 GB, and decodes it a few records at a time.
    Empty files yield no records. A truncated or invalid file fails the job with an error naming the file.
    """
    files = (
        spark.read.format("binaryFile")
        .load(escape_glob(folder))
        .select("path", "content")
    )
    return map_partitions(files, _split_files, "record binary")


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            stream = (
                gzip.GzipFile(fileobj=stream)
                if stream.peek().startswith(_GZIP_MAGIC)
                else stream
            )
            try:
                for records in batched(_iter_records(stream), _RECORDS_PER_BATCH):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})
            except (EOFError, OSError, ValueError) as error:
                raise ValueError(f"{path} is cut off or is no WARC file") from error


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield records delimited by ``Content-Length``, so payloads may contain any bytes, including other records."""
    while version := stream.readline():
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        (length,) = (
            int(line.partition(b":")[2])
            for line in lines
            if line.lower().startswith(b"content-length:")
        )
        terminated_block = stream.read(length + len(BLANK_LINE))
        if not version.startswith(b"WARC/") or terminated_block[length:] != BLANK_LINE:
            raise ValueError("a record does not end where its header says")
        yield b"".join([*lines, terminated_block])
