"""Main streaming job: store and score each transaction, then store the resulting alerts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from cardrisk.jobs.ingest import Scorer, make_scorer, store_and_score
from cardrisk.operators.scoring import score_with_versioned_settings
from cardrisk.operators.uniqueness import unseen
from cardrisk.operators.wire import dead_letters, has_id, with_parsed_fields
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings, load_versions
from cardrisk.sources.stores import Sink, Stores
from cardrisk.streaming.batching import BatchingStrategy, TriggerBatching
from cardrisk.streaming.runner import MicroBatch, Schedule
from cardrisk.workspace import materialize


def versioned_settings_scorer(read_versions: Callable[[], DataFrame]) -> Scorer:
    """Return a scorer that reloads the settings table for each micro-batch.

    Versions added while the stream is running take effect without a restart.
    """

    def score(df: DataFrame, scope: Sequence[str]) -> DataFrame:
        return score_with_versioned_settings(df, load_versions(read_versions()), scope)

    return score


def _decode_messages(messages: DataFrame) -> DataFrame:
    """Decode all messages, keeping the raw key and value only for those without an id."""
    raw_columns = {
        name: when(~has_id(), col(name)) for name in ("msg_key", "msg_value")
    }
    return with_parsed_fields(messages).withColumns(raw_columns)


def start_scoring(
    stream: DataFrame,
    schedule: Schedule,
    stores: Stores,
    settings: RuleSettings | Scorer = DEFAULT_SETTINGS,
    *,
    batching: BatchingStrategy = TriggerBatching(),
    unique_ids: bool = False,
    quarantine: Sink | None = None,
) -> StreamingQuery:
    """Score a stream of binary messages or decoded transactions and write to the stores.

    ``settings`` is either fixed thresholds or a scorer, such as ``versioned_settings_scorer`` or
    one with custom rules. With ``unique_ids``, rows are deduplicated by id: only the first row for
    an id not yet in the store is stored and counted, so a redelivery raises no card alert.
    Messages without an id are written to ``quarantine``, if provided.
    """
    scorer = make_scorer(settings) if isinstance(settings, RuleSettings) else settings
    scope = [batching.column]

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.filter(has_id()).drop("msg_key", "msg_value")
        if unique_ids:
            stored_df = stores.transactions.read_for(valid_df, without=batch.write_id)
            valid_df = materialize(unseen(valid_df, stored_df, scope))
        store_and_score(valid_df, stores, batch.write_id, scope, scorer)
        if quarantine is not None:
            quarantine.append(
                dead_letters(batch.rows.filter(~has_id())), batch.write_id
            )

    decoded_df = _decode_messages(stream) if "msg_value" in stream.columns else stream
    return batching.start(decoded_df, process_batch, schedule)
