"""Strategies for grouping a stream into the batches that the card rules evaluate.

The default is Spark's micro-batch, so alerts depend on trigger timing. The other strategies derive
batches from the data. They produce the same alerts regardless of micro-batch boundaries, and let
one large micro-batch process a backlog of batches in parallel.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from cardrisk.functions.times import (
    SECOND,
    floor_div,
    seconds_between,
    time_bucket_start,
)
from cardrisk.operators.ordering import with_global_row_number
from cardrisk.schemas import TIMESTAMP, LONG, build_schema
from cardrisk.sources.feeds import is_end_of_feed, drop_control_records, with_heartbeat
from cardrisk.streaming.runner import (
    CheckpointedState,
    BatchHandler,
    MicroBatch,
    Schedule,
    start,
)


class BatchingStrategy(ABC):
    """Splits a stream into batches, identified by a column that increases in arrival order."""

    column = "batch_id"
    kind: DataType = LONG

    @property
    def schema(self) -> StructType:
        """The schema of the batch column, as passed to the stores."""
        return build_schema(**{self.column: self.kind})

    @abstractmethod
    def start(
        self, stream: DataFrame, handler: BatchHandler, schedule: Schedule
    ) -> StreamingQuery:
        """Start a query that passes only complete batches, with the batch column, to ``handler``."""


class TriggerBatching(BatchingStrategy):
    """Treats each micro-batch as one batch. Nothing is buffered, so alert latency is lowest."""

    def start(
        self, stream: DataFrame, handler: BatchHandler, schedule: Schedule
    ) -> StreamingQuery:
        def process_batch(batch: MicroBatch) -> None:
            batch_id = lit(batch.number).cast(self.kind)
            handler(replace(batch, rows=batch.rows.withColumn(self.column, batch_id)))

        return start(drop_control_records(stream), process_batch, schedule)


class DataDrivenBatching(BatchingStrategy):
    """Derives batches from the data, so a batch may span several micro-batches.

    The latest batch is buffered until a later one begins or the feed ends. A row that arrives
    after its batch was processed is still processed, but separately from the rest of that batch.
    """

    @abstractmethod
    def label(self, incoming: DataFrame, buffered: DataFrame) -> DataFrame:
        """Union the incoming and buffered rows, with the batch column assigned."""

    def is_complete(self, incoming: DataFrame, buffered: DataFrame) -> bool:
        """Return whether no more rows are expected for the latest batch."""
        return not incoming.filter(is_end_of_feed(incoming)).isEmpty()

    def start(
        self, stream: DataFrame, handler: BatchHandler, schedule: Schedule
    ) -> StreamingQuery:
        data_schema = drop_control_records(stream).drop(self.column).schema
        state = CheckpointedState(schedule, build_schema(data_schema, self.schema))

        def process_complete_batches(batch: MicroBatch) -> None:
            buffered = state.load(batch)
            rows = self.label(drop_control_records(batch.rows), buffered)
            batch_id = col(self.column).cast(LONG)
            is_open = lit(False)
            if not self.is_complete(batch.rows, buffered):
                is_open = batch_id.eqNullSafe(rows.agg(F.max(batch_id)).first()[0])
            state.save(rows.filter(is_open), batch)
            handler(replace(batch, rows=rows.filter(~is_open)))

        return start(stream, process_complete_batches, schedule)


class BatchIdBatching(DataDrivenBatching):
    """Batches rows by their existing ``batch_id`` column."""

    def label(self, incoming: DataFrame, buffered: DataFrame) -> DataFrame:
        return incoming.unionByName(buffered)


@dataclass(frozen=True)
class IntervalBatching(DataDrivenBatching):
    """Batches rows into epoch-aligned tumbling windows of arrival time.

    A live feed needs ``grace_seconds``, or its latest batch stays buffered while the feed is idle.
    When set, that batch is flushed by the first empty trigger at least ``grace_seconds`` after the
    window ends. The grace period must not be enabled or disabled for an existing checkpoint.
    """

    seconds: int = 5
    grace_seconds: int | None = None

    column = "batch_start"
    kind = TIMESTAMP

    def __post_init__(self) -> None:
        if self.seconds < 1:
            raise ValueError("an interval takes at least one second")

    def label(self, incoming: DataFrame, buffered: DataFrame) -> DataFrame:
        window_start = time_bucket_start("arrived_at", self.seconds * SECOND)
        return incoming.withColumn(self.column, window_start).unionByName(buffered)

    def is_complete(self, incoming: DataFrame, buffered: DataFrame) -> bool:
        feed_ended = super().is_complete(incoming, buffered)
        if (
            feed_ended
            or self.grace_seconds is None
            or not drop_control_records(incoming).isEmpty()
        ):
            return feed_ended
        elapsed_seconds = seconds_between(
            self.column, incoming.agg(F.max("arrived_at")).scalar()
        )
        return buffered.filter(
            elapsed_seconds < self.seconds + self.grace_seconds
        ).isEmpty()

    def start(
        self, stream: DataFrame, handler: BatchHandler, schedule: Schedule
    ) -> StreamingQuery:
        source = stream if self.grace_seconds is None else with_heartbeat(stream)
        return super().start(source, handler, schedule)


@dataclass(frozen=True)
class CountBatching(DataDrivenBatching):
    """Batches every ``cap`` messages in arrival order, like a broker's rate limit."""

    cap: int = 1_000

    column = "batch_no"

    def __post_init__(self) -> None:
        if self.cap < 1:
            raise ValueError("a batch takes at least one message")

    def label(self, incoming: DataFrame, buffered: DataFrame) -> DataFrame:
        open_batch = buffered.select(self.column).first()
        messages = incoming.unionByName(buffered.drop(self.column))
        numbered = with_global_row_number(messages, ["arrived_at", "message_id"])
        batch_id = floor_div(col("position") - 1, self.cap) + (
            open_batch[0] if open_batch else 0
        )
        return numbered.withColumn(self.column, batch_id).drop("position")
