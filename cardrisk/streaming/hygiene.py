"""Jobs that clean a stream before scoring: intake, validation, deduplication and late data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, when
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions.times import SECOND, event_micros, seconds_between
from cardrisk.jobs.publishing import Answers, validate_submissions, publish_and_respond
from cardrisk.operators.trailing import TrailingAggregate, with_trailing_aggregates
from cardrisk.operators.uniqueness import deduplicate_by_id
from cardrisk.operators.validation import is_accepted, validate
from cardrisk.operators.wire import has_id
from cardrisk.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    RAW_TRANSACTION_SCHEMA,
    STRING_ARRAY,
    build_schema,
)
from cardrisk.sources.feeds import Feed, drop_control_records
from cardrisk.sources.stores import Sink
from cardrisk.streaming.kernels import pre_aggregate_in_arrow
from cardrisk.streaming.runner import CheckpointedState, MicroBatch, Schedule, start
from cardrisk.streaming.watermarks import shift_time
from cardrisk.workspace import cached

QUARANTINED_ROW_SCHEMA = build_schema(RAW_TRANSACTION_SCHEMA, bad_fields=STRING_ARRAY)
LATE_ROW_SCHEMA = build_schema(
    RAW_TRANSACTION_SCHEMA, watermark_time=TIMESTAMP, seconds_behind=DOUBLE
)

_BATCHES_PER_SLICE = 10_000


def start_intake(
    submissions: DataFrame, schedule: Schedule, topic: Feed, answers: Answers
) -> StreamingQuery:
    """Validate, publish and respond to submissions as they arrive."""

    def process_batch(batch: MicroBatch) -> None:
        publish_and_respond(batch.rows, topic, answers, batch.write_id)

    return start(
        validate_submissions(drop_control_records(submissions)), process_batch, schedule
    )


def start_validation(
    stream: DataFrame, schedule: Schedule, clean: Sink, quarantine: Sink
) -> StreamingQuery:
    """Apply intake validation to rows that bypassed it, and quarantine the invalid ones."""

    def process_batch(batch: MicroBatch) -> None:
        clean.append(batch.rows.filter(is_accepted()), batch.write_id)
        quarantine.append(batch.rows.filter(~is_accepted()), batch.write_id)

    return start(
        validate(drop_control_records(stream), col("arrived_at")),
        process_batch,
        schedule,
    )


def start_deduplication(
    stream: DataFrame, schedule: Schedule, output: Sink, retention_seconds: int = 86_400
) -> StreamingQuery:
    """Keep the earliest row per transaction id and drop duplicates within the retention period.

    Spark's deduplication keeps an arbitrary row within a micro-batch, so it is only used to detect
    new ids. The earliest row for each new id is then selected from the micro-batch.
    """
    rows = drop_control_records(stream).filter(has_id())
    # Halve the retention: an id expires one delay after arrival, and the watermark lags by another.
    delay = f"{math.ceil(retention_seconds / 2)} seconds"
    new_ids = (
        pre_aggregate_in_arrow(rows, ["transaction_id"], {"arrived_at": "min"})
        .withColumn("arrived_at", shift_time("arrived_at"))
        .withWatermark("arrived_at", delay)
        .dropDuplicatesWithinWatermark(["transaction_id"])
        .select("transaction_id", lit(True).alias("is_new"))
    )

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.rows.filter(col("is_new").isNull()).drop("is_new")
        deduplicated = deduplicate_by_id(incoming, ["arrived_at"])
        new_rows = deduplicated.join(
            batch.rows.filter("is_new"), "transaction_id", "left_semi"
        )
        output.append(new_rows, batch.write_id)

    return start(
        rows.unionByName(new_ids, allowMissingColumns=True), process_batch, schedule
    )


def start_late_row_split(
    stream: DataFrame,
    schedule: Schedule,
    main: Sink,
    late: Sink,
    delay_seconds: int = 600,
) -> StreamingQuery:
    """Route rows behind the event-time watermark to ``late`` instead of dropping them.

    Spark's built-in watermark advances per micro-batch. This one advances per ``batch_id``: it is
    the maximum event time of all earlier batches, minus the delay. Future-dated rows, whose event
    time is after their arrival time, don't advance it.
    """
    state = CheckpointedState(schedule, build_schema(batch_id=LONG, latest=LONG))

    def process_batch(batch: MicroBatch) -> None:
        valid_event_micros = when(
            col("event_time") <= col("arrived_at"), event_micros()
        )
        event_times = batch.rows.withColumns(
            {"latest": valid_event_micros, "is_row": lit(True)}
        ).unionByName(state.load(batch), allowMissingColumns=True)
        aggregates = {"before": TrailingAggregate("max", col("latest"), None)}
        with_prior_max = with_trailing_aggregates(
            event_times,
            [],
            col("batch_id"),
            aggregates,
            inclusive=False,
            max_slice=_BATCHES_PER_SLICE,
        )
        watermark = timestamp_micros(col("before") - delay_seconds * SECOND)
        rows = with_prior_max.filter("is_row").withColumn("watermark_time", watermark)
        rows = rows.withColumn(
            "seconds_behind", seconds_between("event_time", "watermark_time")
        )
        is_late = coalesce(col("seconds_behind") > 0, lit(False))
        with cached(rows):
            late.append(rows.filter(is_late), batch.write_id)
            main.append(rows.filter(~is_late), batch.write_id)

        # The latest batch may continue in the next micro-batch, so aggregate it separately.
        is_newest = col("batch_id") == event_times.agg(F.max("batch_id")).scalar()
        grouped = event_times.withColumn("is_newest", is_newest).groupBy("is_newest")
        max_exprs = (F.max(name).alias(name) for name in state.schema.names)
        state.save(grouped.agg(*max_exprs), batch)

    return start(drop_control_records(stream), process_batch, schedule)
