"""Python functions that process Arrow batches on the executors.

They are pickled by value, so executors need pandas and pyarrow but not this package. To keep it
that way, this module must not import anything from the package.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pre_aggregate_in_arrow(
    stream: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Reduce each Arrow batch to one row per key, using the named Arrow aggregate per column.

    Spark only does map-side aggregation for its built-in aggregates. This does the same ahead of
    other stateful operators, so a hot key sends only a few rows through the shuffle.
    """
    result_columns = [f"{name}_{function}" for name, function in aggregates.items()]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                list(keys), use_threads=False
            )
            aggregated = grouped.aggregate(list(aggregates.items())).select(
                [*keys, *result_columns]
            )
            yield from aggregated.rename_columns([*keys, *aggregates]).to_batches()

    rows = stream.select(*keys, *aggregates)
    return rows.mapInArrow(aggregate_batches, rows.schema.toNullable())


def _period_start_indices(gaps: np.ndarray, duration: int) -> np.ndarray:
    """Return the index of the first row in each row's period.

    ``gaps`` holds the time since the previous row. A gap of at least ``duration`` always starts a
    period. The remaining starts are found from all such rows at once, one period per iteration.
    """
    is_start = np.append(gaps >= duration, True)
    offsets = np.cumsum(np.minimum(gaps, duration))
    frontier = np.flatnonzero(is_start[:-1])
    while len(frontier):
        frontier = np.searchsorted(offsets, offsets[frontier] + duration)
        frontier = frontier[~is_start[frontier]]
        is_start[frontier] = True
    return np.maximum.accumulate(np.arange(len(gaps)) * is_start[:-1])


def with_period_start(events: DataFrame, duration: int) -> DataFrame:
    """Add ``period_start``, derived from ``start``. The input must be partitioned by ``card_id``.

    A period of ``duration`` starts at a card's first row, and at its first row after each period
    ends. Rows are streamed in Arrow batches, so a hot card is never fully loaded into memory.
    """

    def assign_periods(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_card_id, last_period_start = None, 0
        for batch in batches:
            card_ids = pa.concat_arrays(
                [pa.array([last_card_id], batch["card_id"].type), batch["card_id"]]
            )
            times = np.append(last_period_start, batch["start"].to_numpy())
            is_same_card = (
                pc.equal(card_ids[1:], card_ids[:-1])
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            gaps = np.append(duration, np.where(is_same_card, np.diff(times), duration))
            period_starts = times[_period_start_indices(gaps, duration)]
            last_card_id = card_ids[-1].as_py()
            last_period_start = period_starts[-1]
            yield batch.append_column("period_start", pa.array(period_starts[1:]))

    output_schema = events.schema.toNullable().add("period_start", "long")
    return events.sortWithinPartitions("card_id", "start").mapInArrow(
        assign_periods, output_schema
    )
