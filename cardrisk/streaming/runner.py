"""Write streams to stores with exactly-once semantics across restarts."""

import logging
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardrisk.folders import Folder, ScratchFolder
from cardrisk.sources.stores import Sink, staging_folder
from cardrisk.sources.tables import conform_to_schema, empty_dataframe
from cardrisk.workspace import materialize_counted, transient_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    If ``every_seconds`` is None, the query processes all available data and stops.
    """

    checkpoint: Folder
    every_seconds: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """The rows processed in one trigger.

    ``write_id`` is an idempotency key. It stays the same when the micro-batch is retried after a
    restart, and changes with a new checkpoint, where batch numbers restart at 0.
    """

    rows: DataFrame
    number: int
    write_id: str


BatchHandler = Callable[[MicroBatch], None]


def _start_unmaterialized(
    stream: DataFrame, handler: BatchHandler, schedule: Schedule, mode: str = "append"
) -> StreamingQuery:
    query_id: Future[str] = Future()

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        handler(MicroBatch(rows, batch_id, f"{query_id.result()}-{batch_id:010d}"))

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(mode)
    if schedule.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.every_seconds} seconds")
    query = writer.start(checkpointLocation=schedule.checkpoint.path)
    query_id.set_result(query.id)
    return query


def start(
    stream: DataFrame, handler: BatchHandler, schedule: Schedule, mode: str = "append"
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each non-empty micro-batch.

    Each micro-batch is first materialized in the shared folder, so the source is read and the state
    is updated exactly once, even if the handler runs several actions or an executor is lost.
    The rows are read back in the caller's session, because a stateful stream's own session disables
    adaptive query execution and therefore skew join handling.
    """

    def materialize_and_handle(batch: MicroBatch) -> None:
        with transient_tables():
            df, count = materialize_counted(batch.rows, session=stream.sparkSession)
            if count:
                checkpoint_path = schedule.checkpoint.path
                log.info(
                    "micro-batch %d of %s: %d rows",
                    batch.number,
                    checkpoint_path,
                    count,
                )
                handler(replace(batch, rows=df))

    return _start_unmaterialized(stream, materialize_and_handle, schedule, mode)


def start_append_query(
    stream: DataFrame, sink: Sink, schedule: Schedule
) -> StreamingQuery:
    """Append a stream to a sink. Micro-batches are read only once, so they aren't materialized."""

    def append_batch(batch: MicroBatch) -> None:
        if sink.has_write(batch.write_id):
            # The rows must still be computed, or the stream's state would miss this micro-batch.
            batch.rows.write.format("noop").mode("append").save()
        else:
            sink.append(batch.rows, batch.write_id)

    return _start_unmaterialized(stream, append_batch, schedule)


class CheckpointedState:
    """A state table persisted in the checkpoint folder between micro-batches.

    A retried micro-batch loads the previous batch's state, not the state from its own last attempt.
    """

    def __init__(self, schedule: Schedule, schema: StructType) -> None:
        self.schema = schema.toNullable()
        self._folder = schedule.checkpoint / "carry_over"
        self._written: list[ScratchFolder] = []

    def _table(self, batch_id: int) -> Folder:
        return self._folder / f"after={batch_id:010d}"

    def load(self, batch: MicroBatch) -> DataFrame:
        """Return the latest state saved before ``batch``, or an empty DataFrame if none exists."""
        saved_ids = (int(name.split("=")[1]) for name in self._folder.names("after="))
        latest_id = max(
            (batch_id for batch_id in saved_ids if batch_id < batch.number),
            default=None,
        )
        if latest_id is None:
            return empty_dataframe(self._folder.spark, self.schema)
        return self._table(latest_id).read(self.schema)

    def save(self, rows: DataFrame, batch: MicroBatch) -> DataFrame:
        """Save the state and read it back. Delete this run's snapshots once no retry needs them."""
        target = self._table(batch.number)
        if not target.exists():
            staging = staging_folder(self._folder)
            conform_to_schema(rows, self.schema).write.parquet(staging.path)
            staging.publish_as(target)
            self._written.append(staging)
            if len(self._written) > 2:
                self._written.pop(0).discard()
        return target.read(self.schema)
