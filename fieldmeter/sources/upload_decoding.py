"""Decode uploaded Parquet files with Arrow inside Spark tasks.

Spark's native reader applies one schema to all files and, when ignoring corrupt files, silently
returns only some of their rows. Reading each file separately isolates its errors. This module only
decodes bytes: string values are passed through for Spark to parse.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

# The output has one metadata row per file, plus one data row for each of the file's records.
DECODED_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("is_file", pa.bool_()),
        ("path", pa.string()),
        ("is_scannable", pa.bool_()),
        (
            "columns",
            pa.list_(pa.struct([("name", pa.string()), ("type", pa.string())])),
        ),
        ("n_rows", pa.int64()),
        ("error", pa.string()),
        ("sensor_id", pa.string()),
        ("reading_type", pa.string()),
        ("timestamp", pa.timestamp("us")),
        ("timestamp_text", pa.string()),
        ("value", pa.float64()),
        ("value_text", pa.string()),
        ("battery_level", pa.float64()),
        ("battery_level_text", pa.string()),
        ("arrived_at", pa.timestamp("us")),
    ]
)

# Spark's native reader can scan files that have these columns with the types above. The last is optional.
_SCANNED_COLUMNS = (
    "sensor_id",
    "timestamp",
    "reading_type",
    "value",
    "battery_level",
    "arrived_at",
)
_SCANNED_CODECS = {"UNCOMPRESSED", "SNAPPY", "GZIP", "ZSTD"}

# Error message for files with null content.
HIDDEN = "not opened, because Spark skips names that begin with a dot or an underscore"

_TYPE_NAMES = {
    "string": "string",
    "large_string": "string",
    "string_view": "string",
    "double": "double",
    "float": "float",
    "int32": "int",
    "int64": "bigint",
}
_MICROS_PER_TICK = {"s": 1_000_000, "ms": 1_000}
_ROWS_PER_BATCH = 65_536


def _unwrap_dictionary_type(dtype: pa.DataType) -> pa.DataType:
    return dtype.value_type if pa.types.is_dictionary(dtype) else dtype


def _type_name(dtype: pa.DataType) -> str:
    dtype = _unwrap_dictionary_type(dtype)
    return (
        "timestamp"
        if pa.types.is_timestamp(dtype)
        else _TYPE_NAMES.get(str(dtype), "other")
    )


def _to_utc_micros(timestamps: pa.ChunkedArray) -> pa.ChunkedArray:
    unit = timestamps.type.unit
    timestamps = timestamps.cast(pa.timestamp(unit))
    if unit == "ns":
        timestamps = pc.floor_temporal(timestamps, unit="microsecond")
    elif unit != "us":
        in_range = pc.less(
            pc.abs(timestamps.cast(pa.int64()).cast(pa.float64(), safe=False)),
            2**62 / _MICROS_PER_TICK[unit],
        )
        timestamps = pc.if_else(in_range, timestamps, None)
    return timestamps.cast(pa.timestamp("us"))


def _convert_reading_column(
    name: str, values: pa.ChunkedArray
) -> dict[str, pa.ChunkedArray]:
    """Map a source column to its output column. Return an empty dict if its name or type is unsupported."""
    dtype = _unwrap_dictionary_type(values.type)
    is_string = _type_name(dtype) == "string"
    is_numeric = (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_decimal(dtype)
    )
    if name in ("sensor_id", "reading_type") and (is_string or is_numeric):
        return {name: values.cast(pa.string())}
    if name in ("timestamp", "value", "battery_level") and is_string:
        return {f"{name}_text": values.cast(pa.string())}
    if name in ("value", "battery_level") and is_numeric:
        return {name: values.cast(pa.float64(), safe=False)}
    if name in ("timestamp", "arrived_at") and pa.types.is_timestamp(dtype):
        return {name: _to_utc_micros(values.cast(dtype))}
    return {}


def _is_scannable(file: pq.ParquetFile, schema: pa.Schema) -> bool:
    """Check whether the file's schema and codecs allow a native Spark scan.

    Spark resolves names case-insensitively, so a column that differs only in case also fails the check.
    """
    actual = [
        (field.name, str(field.type))
        for field in schema
        if field.name.lower() in _SCANNED_COLUMNS
    ]
    expected = [
        (name, str(DECODED_SCHEMA.field(name).type)) for name in _SCANNED_COLUMNS
    ]
    row_groups = map(file.metadata.row_group, range(file.num_row_groups))
    codecs = {
        group.column(i).compression
        for group in row_groups
        for i in range(group.num_columns)
    }
    return (
        sorted(actual) in (sorted(expected), sorted(expected[:-1]))
        and codecs <= _SCANNED_CODECS
    )


def _decode_file(
    file_info: dict, content: pa.Buffer | None, footer_only: bool, skip_scannable: bool
) -> tuple[dict, pa.Table | None]:
    """Return a file's metadata, plus its data if requested and the whole file is readable."""
    name = file_info["file_name"]
    metadata = file_info | {"is_file": True, "is_scannable": False}
    if content is None:
        return metadata | {"error": HIDDEN}, None
    try:
        file = pq.ParquetFile(
            pa.BufferReader(content),
            coerce_int96_timestamp_unit="us",
            page_checksum_verification=True,
        )
        schema = file.schema_arrow
        metadata["columns"] = [
            {"name": field.name, "type": _type_name(field.type)} for field in schema
        ]
        if footer_only:
            return metadata, None
        table = file.read(use_threads=False)
        table.validate(full=True)
        if table.num_rows != file.metadata.num_rows:
            raise ValueError(
                f"the footer promises {file.metadata.num_rows} rows but {table.num_rows} were read"
            )
    except (pa.ArrowException, OSError, ValueError) as error:
        return metadata | {"error": str(error)}, None

    metadata |= {"n_rows": table.num_rows, "is_scannable": _is_scannable(file, schema)}
    if skip_scannable and metadata["is_scannable"]:
        return metadata, None
    arrays = {
        "file_name": pa.repeat(name, table.num_rows),
        "is_file": pa.repeat(False, table.num_rows),
    }
    for column_name, values in zip(table.column_names, table.columns, strict=True):
        arrays = _convert_reading_column(column_name, values) | arrays
    arrival_times = arrays.get(
        "arrived_at", pa.nulls(table.num_rows, pa.timestamp("us"))
    )
    arrays["arrived_at"] = arrival_times.fill_null(
        pa.scalar(file_info.get("arrived_at"), arrival_times.type)
    )
    columns = [
        arrays.get(field.name, pa.nulls(table.num_rows, field.type))
        for field in DECODED_SCHEMA
    ]
    return metadata, pa.Table.from_arrays(columns, schema=DECODED_SCHEMA)


def _concat_to_batches(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    return pa.concat_tables(tables).combine_chunks().to_batches(_ROWS_PER_BATCH)


def decode_files(
    batches: Iterator[pa.RecordBatch],
    footer_only: bool = False,
    skip_scannable: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``file_name`` and ``content`` into batches with ``DECODED_SCHEMA``.

    The input may also include each file's ``path`` and a default ``arrived_at`` for rows without one.
    """
    for batch in batches:
        metadata_rows = []
        buffered_tables = []
        n_buffered_rows = 0
        for file_info, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"], strict=True
        ):
            metadata, table = _decode_file(
                file_info, content.as_buffer(), footer_only, skip_scannable
            )
            metadata_rows.append(metadata)
            if table is not None:
                buffered_tables.append(table)
                n_buffered_rows += table.num_rows
            if n_buffered_rows >= _ROWS_PER_BATCH:
                yield from _concat_to_batches(buffered_tables)
                buffered_tables, n_buffered_rows = [], 0
        yield from _concat_to_batches(
            [*buffered_tables, pa.Table.from_pylist(metadata_rows, DECODED_SCHEMA)]
        )


def write_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` under its escaped ``file_name``. Task retries overwrite the same files."""
    fs, output_dir = FileSystem.from_uri(folder_uri)
    for batch in batches:
        for name, content in zip(
            batch["file_name"].to_pylist(), batch["content"], strict=True
        ):
            escaped_name = "".join(
                quote(char, safe=" ") if char.isascii() else char for char in name
            )
            with fs.open_output_stream(
                f"{output_dir}/file_name={escaped_name}", compression=None
            ) as file:
                file.write(content.as_buffer())
        yield batch.select(["file_name"])
