"""Publish/subscribe feeds for streaming data between jobs."""

import math
from collections.abc import Iterator, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from cardrisk.folders import Folder
from cardrisk.functions.times import floor_div
from cardrisk.operators.ordering import row_index_in_partition, repartition_by_range
from cardrisk.schemas import BOOLEAN, MESSAGE_SCHEMA, build_schema
from cardrisk.sources.stores import (
    Sink,
    staging_folder,
    write_folder_name,
    write_atomically,
)
from cardrisk.sources.tables import conform_to_schema

END_OF_FEED = "end_of_feed"

MIN_ROWS_PER_FILE = 5_000
MAX_ROWS_PER_FILE = 5_000_000
MAX_DELIVERY_FILES = 100_000


class Feed(Protocol):
    """A publish/subscribe interface backed by a broker topic or a folder."""

    def publish(self, rows: DataFrame, write_id: str) -> None:
        """Publish rows to the feed."""

    def subscribe(self) -> DataFrame:
        """Return the feed as a streaming DataFrame."""


def is_end_of_feed(rows: DataFrame) -> Column:
    """Return a predicate matching the end-of-feed marker. Unbounded feeds have no marker."""
    return (
        col(END_OF_FEED).eqNullSafe(True) if END_OF_FEED in rows.columns else lit(False)
    )


def drop_control_records(rows: DataFrame) -> DataFrame:
    """Filter out the end-of-feed marker and heartbeat records."""
    if END_OF_FEED not in rows.columns:
        return rows
    return rows.filter(col(END_OF_FEED).isNull()).drop(END_OF_FEED)


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add one timestamped heartbeat per second so that an idle feed still triggers micro-batches."""
    rate_df = (
        stream_df.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
    )
    heartbeats_df = rate_df.select(
        col("timestamp").alias("arrived_at"), lit(False).alias(END_OF_FEED)
    )
    return stream_df.unionByName(heartbeats_df, allowMissingColumns=True)


def _with_part_number(
    df: DataFrame, order_cols: Sequence[str], parts: int, rows: int
) -> DataFrame:
    """Add a ``part`` column that splits the rows into parts of roughly equal size."""
    rows_per_part = max(math.ceil(rows / parts), 1)
    partition_id = spark_partition_id()
    if not order_cols:
        chunk_index = floor_div(
            row_index_in_partition(), min(rows_per_part, MAX_ROWS_PER_FILE)
        )
        return df.withColumn("part", (partition_id + chunk_index) % parts)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files_per_part = max(
        min(
            parallelism, rows_per_part // MIN_ROWS_PER_FILE, MAX_DELIVERY_FILES // parts
        ),
        math.ceil(rows_per_part / MAX_ROWS_PER_FILE),
    )
    return repartition_by_range(df, order_cols, parts * files_per_part).withColumn(
        "part", floor_div(partition_id, files_per_part)
    )


class FolderFeed(Sink):
    """A feed backed by Parquet files. Each write is published atomically.

    Unlike a broker topic, it can be closed. Jobs holding state for future input, such as open
    windows, then flush their remaining results.

    With ``max_bytes_per_trigger``, each micro-batch reads the oldest files up to that size, and at
    least one file. Files from the same write may then be read in any order.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType = MESSAGE_SCHEMA,
        max_bytes_per_trigger: int | None = None,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self._cap = (
            {"maxBytesPerTrigger": max_bytes_per_trigger}
            if max_bytes_per_trigger
            else {}
        )

    def _load(self, reader) -> DataFrame:
        self.folder.create()
        reader = reader.schema(build_schema(self.schema, **{END_OF_FEED: BOOLEAN}))
        return reader.option("recursiveFileLookup", True).parquet(self.folder.path)

    def _check_open(self) -> None:
        if (self.folder / END_OF_FEED).exists():
            raise RuntimeError(f"the feed {self.folder.path} is closed")

    def has_write(self, write_id: str) -> bool:
        return (self.folder / write_folder_name(write_id)).exists()

    def publish(self, rows: DataFrame, write_id: str) -> None:
        """Publish rows idempotently, skipping the write if ``write_id`` is already published."""
        if not self.has_write(write_id):
            self._check_open()
            target = self.folder / write_folder_name(write_id)
            write_atomically(conform_to_schema(rows, self.schema), self.folder, target)

    def append(self, rows: DataFrame, write_id: str) -> None:
        """Publish a job's results so that a downstream job can read them as a stream."""
        self.publish(rows, write_id)

    def close(self) -> None:
        """Write the end-of-feed marker to signal that no more data will be published."""
        target = self.folder / END_OF_FEED
        if not target.exists():
            marker_df = self.folder.spark.sql(f"SELECT true AS {END_OF_FEED}")
            write_atomically(marker_df, self.folder, target)

    def subscribe(self) -> DataFrame:
        return self._load(self.folder.spark.readStream.options(**self._cap))

    def read(self) -> DataFrame:
        """Return all rows published so far as a batch DataFrame."""
        return drop_control_records(self._load(self.folder.spark.read))

    def deliver(
        self, df: DataFrame, order_cols: Sequence[str], parts: int, rows: int
    ) -> Iterator[int]:
        """Publish ``df`` in ``order_cols`` order, one part per iteration, then close the feed.

        ``rows`` is the approximate row count. The data is staged in a single parallel write, so
        each iteration only renames a folder. No shuffle is needed if ``order_cols`` is empty.
        """
        self._check_open()
        staging = staging_folder(self.folder)
        partitioned_df = _with_part_number(
            conform_to_schema(df, self.schema), order_cols, parts, rows
        )
        partitioned_df.write.partitionBy("part").parquet(staging.path)
        for part in range(parts):
            part_folder = staging.inner(f"part={part}")
            if part_folder.exists():
                part_folder.publish_as(
                    self.folder / write_folder_name(f"delivery-{part:06d}")
                )
            if part == parts - 1:
                staging.discard()
                self.close()
            yield part
