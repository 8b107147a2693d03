"""Fault injection to verify on real data that scoring recovers from its worst-case failure."""

from dataclasses import replace
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cardrisk.folders import Folder
from cardrisk.sources.feeds import FolderFeed
from cardrisk.sources.stores import Store, Stores
from cardrisk.streaming.replay import Job, delivery_count, drain


class PlannedStop(Exception):
    """An injected failure used to test recovery."""


class WriteFailingStore(Store):
    """A store that can be read but fails every write."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.refused = False

    def read(self, without: str | None = None) -> DataFrame:
        return self.store.read(without)

    def append(self, rows: DataFrame, write_id: str) -> None:
        self.refused = True
        raise PlannedStop(f"stopped before the write {write_id}")


def simulate_failure_and_recovery(
    messages: DataFrame, folder: Folder, stores: Stores, job: Job
) -> None:
    """Replay messages through a scoring job that fails once between its two writes.

    The first delivery succeeds. On the second, the job writes the transactions and fails before
    writing the alerts. A third arrives while it is down. The job then drains the backlog and
    restarts once more with no new data. The stores must match those of an uninterrupted run.
    """
    feed = FolderFeed(folder / "feed", messages.schema)
    row_count = messages.count()

    def run_job(target_stores: Stores) -> None:
        drain(feed.subscribe(), folder, partial(job, stores=target_stores))

    def run_with_alert_write_failure() -> None:
        failing_store = WriteFailingStore(stores.alerts)
        try:
            run_job(replace(stores, alerts=failing_store))
        except StreamingQueryException:
            if not failing_store.refused:
                raise

    num_deliveries = delivery_count(folder.spark, row_count, at_least=3)
    for delivery in feed.deliver(messages, ["arrived_at"], num_deliveries, row_count):
        if delivery == 1:
            run_with_alert_write_failure()
        else:
            run_job(stores)
    run_job(stores)
