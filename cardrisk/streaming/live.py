"""Run intake and scoring concurrently on a processing-time trigger until stopped."""

import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardrisk.folders import Folder
from cardrisk.jobs.publishing import Answers
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings
from cardrisk.sources.feeds import Feed
from cardrisk.sources.stores import Sink, Stores
from cardrisk.streaming.hygiene import start_intake
from cardrisk.streaming.runner import Schedule
from cardrisk.streaming.scoring import start_scoring

TRIGGER_SECONDS = 5


def _await_first_trigger(query: StreamingQuery) -> None:
    while query.isActive and query.lastProgress is None:
        time.sleep(0.1)
    if not query.isActive:
        query.awaitTermination()


@contextmanager
def running_live(
    submissions: DataFrame,
    topic: Feed,
    answers: Answers,
    stores: Stores,
    checkpoint: Folder,
    settings: RuleSettings = DEFAULT_SETTINGS,
    *,
    every_seconds: int = TRIGGER_SECONDS,
    quarantine: Sink | None = None,
) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
    """Start the intake and scoring queries, and stop them when the context exits.

    Scoring starts first: if it reads from a topic's latest offsets, it must resolve them before
    intake publishes anything. It deduplicates by id, since a broker may redeliver a message.
    """
    with ExitStack() as stack:
        schedule = Schedule(checkpoint / "scoring", every_seconds)
        scoring_query = start_scoring(
            topic.subscribe(),
            schedule,
            stores,
            settings,
            unique_ids=True,
            quarantine=quarantine,
        )
        stack.callback(scoring_query.stop)
        _await_first_trigger(scoring_query)
        schedule = Schedule(checkpoint / "intake", every_seconds)
        intake_query = start_intake(submissions, schedule, topic, answers)
        stack.callback(intake_query.stop)
        yield intake_query, scoring_query
