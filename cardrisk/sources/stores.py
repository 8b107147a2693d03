"""Tables with idempotent writes, so jobs can retry without duplicating or losing rows."""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, desc, lit, pmod, substring_index, when, xxhash64
from pyspark.sql.types import DataType, StructType

from cardrisk.folders import Folder, ScratchFolder
from cardrisk.functions.times import DAY, time_bucket
from cardrisk.operators.groups import first_per_key
from cardrisk.operators.ordering import repartition_by_range
from cardrisk.schemas import (
    BATCH_ID_SCHEMA,
    LONG,
    STORED_ALERT_SCHEMA,
    STORED_TRANSACTION_SCHEMA,
    build_schema,
)
from cardrisk.sources.tables import conform_to_schema, empty_dataframe
from cardrisk.workspace import write_and_count

IDS_PER_BUCKET = 250_000
MAX_PROBES = 5_000

_DAY = "store_day"
_REWRITE = "rewrite"
_SINGLE_DAYS = 64


class Sink(ABC):
    """A destination for job output."""

    @abstractmethod
    def append(self, rows: DataFrame, write_id: str) -> None:
        """Append rows. Writes with the same ``write_id`` are idempotent."""

    def has_write(self, write_id: str) -> bool:
        """Return whether an append with this id would be skipped without evaluating its rows."""
        return False


class Store(Sink):
    """A sink that can be read back."""

    @abstractmethod
    def read(self, without: str | None = None) -> DataFrame:
        """Read all rows, excluding write id ``without`` so a retry doesn't see its own output."""

    def read_for(self, rows: DataFrame, without: str | None = None) -> DataFrame:
        """Return at least the ``transaction_id`` of every stored row whose id is in ``rows``."""
        return self.read(without)

    def read_newest(self, min_rows: int, where: Column | None = None) -> DataFrame:
        """Return a superset of the latest ``min_rows`` rows that satisfy ``where``."""
        return self.read()


def new_write_id(prefix: str) -> str:
    """Generate a unique id for a write that does its own check for already stored rows."""
    return f"{prefix}-{uuid.uuid4().hex}"


def write_folder_name(write_id: str) -> str:
    """Validate a write id and return its partition folder name."""
    if not re.fullmatch(r"[\w.-]+", write_id, re.ASCII):
        raise ValueError(
            f"a write id takes letters, digits, '_', '.' and '-': {write_id!r}"
        )
    return f"write_id={write_id}"


def _partition_value(name: str) -> Column:
    """Extract the value of partition ``name`` from a row's file path, or "" if absent."""
    path = col("_metadata.file_path")
    prefix = f"/{name}="
    value = substring_index(substring_index(path, prefix, -1), "/", 1)
    return when(path.contains(prefix), value).otherwise("")


def _bloom_filter_options() -> dict[str, str]:
    """Return Parquet Bloom filter options sized so a batch's id lookups skip most buckets."""
    return {
        "parquet.bloom.filter.enabled#transaction_id": "true",
        "parquet.bloom.filter.expected.ndv#transaction_id": str(IDS_PER_BUCKET),
        "parquet.bloom.filter.fpp#transaction_id": str(0.05 / MAX_PROBES),
        "parquet.bloom.filter.max.bytes": str(2 * 2**20),
    }


def staging_folder(folder: Folder) -> ScratchFolder:
    """Return a folder for uncommitted files. The underscore hides it from Spark's readers."""
    return (folder / "_pending").scratch("write")


def write_atomically(rows: DataFrame, root: Folder, target: Folder) -> None:
    """Stage rows and publish them atomically at ``target``. Empty writes are discarded."""
    staging = staging_folder(root)
    if write_and_count(rows, staging):
        staging.publish_as(target)
    else:
        staging.discard()


class ParquetStore(Store):
    """A Parquet table laid out as ``version=<n>/write_id=<id>/``.

    Each write is committed with a single rename, so the file system must support atomic renames,
    as it must for Spark's streaming checkpoints. Data is never overwritten: ``rewrite`` adds a
    version, and readers use the latest one.
    """

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema

    @classmethod
    def copy_of(cls, rows: DataFrame, folder: Folder) -> ParquetStore:
        """Create a store seeded with the given rows."""
        store = cls(folder, rows.schema.toNullable())
        store.append(rows, "opening")
        return store

    def _versions(self) -> list[int]:
        return [int(name.split("=")[1]) for name in self.folder.names("version=")] or [
            0
        ]

    def _version(self, version: int) -> Folder:
        return self.folder / f"version={version:08d}"

    def _current(self) -> Folder:
        return self._version(self._versions()[-1])

    def has_write(self, write_id: str) -> bool:
        name = write_folder_name(write_id)
        return any(
            (self._version(version) / name).exists() for version in self._versions()
        )

    def append(self, rows: DataFrame, write_id: str) -> None:
        """Append rows, unless the write id is already committed in any version."""
        if not self.has_write(write_id):
            target = self._current() / write_folder_name(write_id)
            write_atomically(conform_to_schema(rows, self.schema), self.folder, target)

    def read(self, without: str | None = None) -> DataFrame:
        """Return a snapshot of the table; later writes are not visible in it."""
        return self._read_files(
            _partition_value("write_id") != without if without else lit(True)
        )

    def _read_files(self, partition_filter: Column) -> DataFrame:
        """Read the files matching ``partition_filter``. Other files are pruned, not opened."""
        current = self._current()
        if not current.exists():
            return empty_dataframe(current.spark, self.schema)
        reader = current.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(current.path).filter(partition_filter)

    def _writer(self, rows: DataFrame, sort_columns: Sequence[str]) -> DataFrameWriter:
        return (
            repartition_by_range(rows, sort_columns).sortWithinPartitions(*sort_columns)
            if sort_columns
            else rows
        ).write

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        sort_columns: Sequence[str] = (),
        **parquet_options: str,
    ) -> DataFrame:
        """Write the transformed table as a new version sorted by ``sort_columns``.

        Returns the result of ``transform``. An interrupted rewrite leaves the old version intact.
        Writers should be paused; the rewrite is aborted if a concurrent write is detected.
        """
        version = self._versions()[-1]
        initial_writes = self._version(version).names("write_id=")
        staging = staging_folder(self.folder)
        transformed = transform(self.read())
        writer = self._writer(
            conform_to_schema(transformed, self.schema), sort_columns
        ).options(**parquet_options)
        writer.parquet((staging / write_folder_name(new_write_id(_REWRITE))).path)
        if self._version(version).names("write_id=") != initial_writes:
            staging.discard()
            raise RuntimeError(
                f"{self.folder.path} was written to while it was being rewritten"
            )
        staging.publish_as(self._version(version + 1))
        return transformed


class DailyStore(ParquetStore):
    """A store that is partitioned on rewrite by the UTC epoch day of ``time_column``."""

    def __init__(self, folder: Folder, schema: StructType, time_column: str) -> None:
        super().__init__(folder, schema)
        self.time = time_column

    def _writer(self, rows: DataFrame, sort_columns: Sequence[str]) -> DataFrameWriter:
        with_day = rows.withColumn(_DAY, time_bucket(self.time, DAY))
        return (
            super()
            ._writer(with_day, [_DAY, *(sort_columns or [self.time])])
            .partitionBy(_DAY)
        )

    def _days(self) -> list[int]:
        """List the day partitions, latest first."""
        current = self._current()
        rewrites = current.names(write_folder_name(_REWRITE))
        values = (
            name.split("=")[1]
            for rewrite in rewrites
            for name in (current / rewrite).names(_DAY)
        )
        return sorted(
            (int(value) for value in values if value[-1].isdigit()), reverse=True
        )

    def read_newest(self, min_rows: int, where: Column | None = None) -> DataFrame:
        """Read rows appended since the last rewrite, plus enough days for ``min_rows`` matches.

        Day partitions are counted one at a time at first, then in exponentially growing chunks.
        Rows with a null timestamp are treated as the oldest.
        """
        rows = self.read()
        day = _partition_value(_DAY)
        days = self._days()
        matches = rows if where is None else rows.filter(where)
        match_count = 0
        days_scanned = 0
        while days_scanned < len(days):
            chunk = days[
                days_scanned : (
                    days_scanned + 1
                    if days_scanned < _SINGLE_DAYS
                    else 2 * days_scanned
                )
            ]
            match_count += matches.filter(
                day.try_cast(LONG).between(chunk[-1], chunk[0])
            ).count()
            days_scanned += len(chunk)
            if match_count >= min_rows:
                return rows.filter((day == "") | (day.try_cast(LONG) >= chunk[-1]))
        return rows


class TransactionStore(DailyStore):
    """A daily store that looks up a small batch's transaction ids without a full scan.

    The ids of each large write, such as a compaction, are copied once into a hash-partitioned
    index. Indexes are optional: a write without one is scanned instead.
    """

    def __init__(self, folder: Folder, schema: StructType) -> None:
        super().__init__(folder, schema, "event_time")
        self._bucket_counts: dict[str, dict[str, int]] = {}
        self._catching_up = False

    def _buckets(self, write_id: str, count: int) -> Folder:
        return self.folder / "_ids" / f"{write_id}.{count}"

    def _bucket_large_writes(self) -> dict[str, int]:
        """Build missing id indexes and return the bucket count of each indexed write."""
        write_id_column = _partition_value("write_id")
        large_writes = (
            self.read()
            .groupBy(write_id_column)
            .count()
            .filter(col("count") >= 2 * IDS_PER_BUCKET)
        )
        bucket_counts = {
            write_id: row_count // IDS_PER_BUCKET
            for write_id, row_count in large_writes.collect()
        }
        for write_id, count in bucket_counts.items():
            if not self._buckets(write_id, count).exists():
                self._write_buckets(write_id, count)
        return bucket_counts

    def _write_buckets(self, write_id: str, count: int) -> None:
        bucket = pmod(xxhash64("transaction_id"), lit(count)).alias("bucket")
        rows = self._read_files(_partition_value("write_id") == write_id)
        # Null-id placeholders ensure every bucket has a folder, even with few distinct ids.
        placeholders = self.folder.spark.range(count).select(lit(None), "id")
        ids = rows.select("transaction_id", bucket).union(placeholders)
        staging = staging_folder(self.folder)
        writer = ids.distinct().repartition("bucket").write.partitionBy("bucket")
        writer.options(**_bloom_filter_options()).parquet(staging.path)
        staging.publish_as(self._buckets(write_id, count))

    def read_for(self, rows: DataFrame, without: str | None = None) -> DataFrame:
        """Look up a small batch's ids in their index buckets. Use a full scan for a large batch.

        The batch after a large one also uses a full scan, since it may be the last of a backlog
        and building the indexes costs far more than one scan.
        """
        current = self._current()
        probes = rows.select("transaction_id", xxhash64("transaction_id")).take(
            MAX_PROBES + 1
        )
        was_catching_up, self._catching_up = self._catching_up, len(probes) > MAX_PROBES
        if self._catching_up or was_catching_up or not current.exists():
            self._bucket_counts.clear()
            return self.read(without)
        if current.path not in self._bucket_counts:
            self._bucket_counts = {current.path: self._bucket_large_writes()}
        bucket_counts = self._bucket_counts[current.path]
        skip_scan = _partition_value("write_id").isin([*bucket_counts, without or ""])
        unindexed_ids = self._read_files(~skip_scan).select("transaction_id")
        bucket_paths = {
            (self._buckets(write_id, count) / f"bucket={id_hash % count}").path
            for write_id, count in bucket_counts.items()
            if write_id != without
            for _, id_hash in probes
        }
        if not bucket_paths:
            return unindexed_ids
        indexed_ids = current.spark.read.schema(unindexed_ids.schema).parquet(
            *bucket_paths
        )
        return unindexed_ids.union(
            indexed_ids.filter(
                indexed_ids.transaction_id.isin([row[0] for row in probes])
            )
        )


class KeyedStore:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, and reads select each key's highest revision.
    """

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]) -> None:
        self.keys = keys
        self._revisions = ParquetStore(folder, build_schema(schema, revision=LONG))

    def _newest(self, revisions: DataFrame) -> DataFrame:
        return first_per_key(revisions, self.keys, [desc("revision")])

    def upsert(self, rows: DataFrame, write_id: str, revision: int) -> None:
        """Insert or update rows by key. ``revision`` must increase with each write."""
        self._revisions.append(rows.withColumn("revision", lit(revision)), write_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._revisions.read()).drop("revision")

    def compact(self) -> None:
        """Rewrite the table without superseded revisions to keep reads cheap."""
        self._revisions.rewrite(self._newest)


@dataclass(frozen=True)
class Stores:
    """The output stores of a scoring job. ``progress`` records the alert count per batch."""

    transactions: Store
    alerts: Store
    progress: Store | None = None

    @classmethod
    def under(
        cls,
        folder: Folder,
        batch_schema: StructType = BATCH_ID_SCHEMA,
        **extra_columns: DataType,
    ) -> Stores:
        """Create Parquet stores under one folder, with the batch column and any extra columns."""
        return cls(
            TransactionStore(
                folder / "transactions",
                build_schema(STORED_TRANSACTION_SCHEMA, batch_schema, **extra_columns),
            ),
            DailyStore(
                folder / "alerts",
                build_schema(STORED_ALERT_SCHEMA, batch_schema, **extra_columns),
                "detected_at",
            ),
            ParquetStore(folder / "progress", build_schema(batch_schema, alerts=LONG)),
        )

    def starting_with(self, transactions: DataFrame, alerts: DataFrame) -> Stores:
        """Seed the stores with existing transactions and alerts."""
        self.transactions.append(transactions, "opening")
        self.alerts.append(alerts, "opening")
        return self
