"""Replay tables through streaming jobs, to process a backlog or test a job on historical data."""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardrisk.folders import Folder
from cardrisk.session import session_settings
from cardrisk.sources.feeds import FolderFeed
from cardrisk.streaming.runner import Schedule

# A job takes one or more streams, followed by a schedule.
Job = Callable[..., StreamingQuery]

# A stateful job holds a micro-batch in its state store, so deliveries are capped at this size.
DELIVERED_ROWS_PER_CORE = 250_000
MIN_ROWS_PER_STATE_PARTITION = 20_000

_PARTITIONS = "spark.sql.shuffle.partitions"


def delivery_count(spark: SparkSession, rows: int, at_least: int = 2) -> int:
    """Return the number of deliveries needed to keep each micro-batch within cluster capacity."""
    capacity = DELIVERED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(at_least, math.ceil(rows / capacity))


def _state_partitions(
    spark: SparkSession, rows: int, deliveries: int
) -> dict[str, str]:
    """Return a Spark config that sizes the state partition count for a single delivery.

    Spark never coalesces state partitions, and each stateful task reports metrics for all of them,
    so the metrics volume per micro-batch grows quadratically with the partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(cores, math.ceil(rows / MIN_ROWS_PER_STATE_PARTITION)),
        math.ceil(rows / (deliveries * DELIVERED_ROWS_PER_CORE)),
    )
    return {_PARTITIONS: str(min(num_partitions, int(spark.conf.get(_PARTITIONS))))}


def drain(stream: DataFrame, folder: Folder, job: Job) -> None:
    """Run a streaming job from its checkpoint in ``folder`` over all available data."""
    job(stream, Schedule(folder / "checkpoint")).awaitTermination()


def _process_deliveries(
    delivery_iter: Iterable, start_query: Callable[[], StreamingQuery]
) -> None:
    """Process deliveries in a single query run, finishing each before requesting the next."""
    query = None
    try:
        for _ in delivery_iter:
            query = query or start_query()
            query.processAllAvailable()
    finally:
        if query:
            query.stop()


def replay_multiple_streams(
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    folder: Folder,
    job: Job,
    deliveries: int | None = None,
) -> None:
    """Like ``replay``, for multiple input streams given as (DataFrame, sort columns) pairs."""
    spark = folder.spark
    row_counts = [df.count() for df, _ in tables]
    num_deliveries = deliveries or delivery_count(spark, sum(row_counts))
    feeds = [
        FolderFeed(folder / f"feed_{n}", df.schema) for n, (df, _) in enumerate(tables)
    ]
    producers = (
        feed.deliver(df, order_by, num_deliveries, row_count)
        for feed, (df, order_by), row_count in zip(feeds, tables, row_counts)
    )

    def start_query() -> StreamingQuery:
        streams = (feed.subscribe() for feed in feeds)
        with session_settings(
            spark, _state_partitions(spark, sum(row_counts), num_deliveries)
        ):
            return job(*streams, Schedule(folder / "checkpoint", every_seconds=0))

    delivery_iter = zip(*producers)
    _process_deliveries(islice(delivery_iter, 1), start_query)
    _process_deliveries(delivery_iter, start_query)


def replay(
    df: DataFrame,
    order_by: Sequence[str],
    folder: Folder,
    job: Job,
    deliveries: int | None = None,
) -> None:
    """Replay a whole table through a streaming job, ordered by ``order_by``, which may be empty.

    The table is split into ``deliveries`` chunks, by default based on its row count. The job is
    stopped after the first and resumed from its checkpoint, so recovery failures surface early,
    while the state is still cheap to load.
    """
    replay_multiple_streams([(df, order_by)], folder, job, deliveries)
