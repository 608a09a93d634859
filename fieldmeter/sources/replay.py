"""Replay archived deliveries as files to backfill or test the jobs that monitor a directory."""

from collections.abc import Iterator
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter import filesystem
from fieldmeter.functions.times import to_local_date
from fieldmeter.sources import upload_decoding
from fieldmeter.sources.inbox import GROUP_COLUMN, Inbox
from fieldmeter.sources.parquet import write_partitioned
from fieldmeter.workspace import materialize_summary


def deliver_files(deliveries: DataFrame, inbox: Inbox) -> None:
    """Append one delivery per ``file_name`` to the inbox. Very large deliveries span multiple part files."""
    rebalanced_df = deliveries.select("file_name", *inbox.schema.names).hint(
        "rebalance", "file_name"
    )
    write_partitioned(rebalanced_df, inbox.path, ["file_name"], "append")


def deliver_text_files(lines: DataFrame, output_dir: str) -> None:
    """Write the ``line_text`` of each ``file_name`` as UTF-8 text, ordered by ``line_no``."""
    sorted_df = lines.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    sorted_df.select("file_name", "line_text").write.mode("append").partitionBy(
        "file_name"
    ).text(output_dir)


def deliver_binary_files(files: DataFrame, inbox: Inbox) -> None:
    """Write each ``content`` unchanged as the delivery ``file_name``. No job may read the inbox concurrently.

    Spark has no binary file writer, so tasks write through Arrow, which needs access to the directory.
    """
    spark = files.sparkSession
    filesystem.make_dirs(spark, inbox.path)
    write_partition = partial(
        upload_decoding.write_files,
        folder_uri=filesystem.get_qualified_uri(spark, inbox.path),
    )
    written_df = files.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def replay_in_batches(
    deliveries: DataFrame, inbox: Inbox, num_batches: int | None = None
) -> Iterator[date]:
    """Replay files by the UTC date of their earliest ``arrived_at``, daily or in about ``num_batches`` batches.

    Yields each batch's end date once its files are in the inbox. One job writes all batches to a hidden
    staging directory. Each is then moved into the inbox with a single rename, so readers never see partial files.
    """
    spark = deliveries.sparkSession
    staging_dir = f"{inbox.path}/_waiting"
    arrivals = materialize_summary(
        deliveries.groupBy("file_name").agg(
            to_local_date(F.min("arrived_at")).alias("_day")
        )
    )
    days = sorted(day for (day,) in arrivals.select("_day").distinct().collect())
    if not days:
        return
    days_per_batch = ceil(len(days) / num_batches) if num_batches else 1
    end_dates = sorted({*days[days_per_batch - 1 :: days_per_batch], days[-1]})
    batch_end_date = F.array_min(
        F.filter(F.lit(end_dates), lambda end_date: end_date >= F.col("_day"))
    )
    df = deliveries.join(
        arrivals.select("file_name", batch_end_date.alias(GROUP_COLUMN)), "file_name"
    )
    partition_cols = [GROUP_COLUMN, "file_name"]
    write_partitioned(
        df.select(*partition_cols, *inbox.schema.names).hint("rebalance", "file_name"),
        staging_dir,
        partition_cols,
        "append",
    )
    for day in end_dates:
        filesystem.move(
            spark,
            f"{staging_dir}/{GROUP_COLUMN}={day}",
            f"{inbox.path}/{GROUP_COLUMN}={day}",
        )
        yield day
