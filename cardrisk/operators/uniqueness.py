"""Deduplicate transactions by id, both within a feed and against a store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cardrisk.operators.groups import first_per_key
from cardrisk.schemas import LONG, TEXT, TRANSACTION_FIELDS

# Blocked Bloom filter sized at two bytes per id, for a false positive rate of about 0.1%.
_WORDS_PER_BLOCK = 8
_IDS_PER_BLOCK = 32

# Empty blocks take no space, and this minimum makes false positives negligible for small batches.
_MIN_BLOCKS = 4_096

# Above this row count, the Bloom filter is too large to broadcast.
MAX_SCREENED_ROWS = 32_000_000


def deduplicate_by_id(
    rows: DataFrame, order_by: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Keep the first row per transaction id, ordered by ``order_by`` and then by event time.

    The remaining columns break ties, so the result never depends on input order.
    """
    sort_columns = dict.fromkeys(
        [*order_by, "event_time", *TRANSACTION_FIELDS, *rows.columns]
    )
    sort_order = [
        asc_nulls_last(name) for name in sort_columns if name != "transaction_id"
    ]
    return first_per_key(rows, ["transaction_id"], sort_order)


def find_existing_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ids in ``rows`` that already exist in the store.

    Joining in this direction lets Spark broadcast a small batch and scan the store's id column in
    place. An anti-join against the store itself would shuffle all of its ids for every batch.
    """
    incoming_ids = rows.select("transaction_id").distinct()
    return stored.select("transaction_id").join(
        incoming_ids, "transaction_id", "left_semi"
    )


def _hashed(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Hash each id to a Bloom filter ``block`` and a ``digest`` that determines its bits."""
    id_string = col("transaction_id").cast(TEXT)
    return rows.select(
        "transaction_id",
        pmod(xxhash64(id_string), lit(num_blocks)).alias("block"),
        xxhash64(id_string, lit("bits")).alias("digest"),
    )


def _bloom_bit_mask(word: int) -> Column:
    """Return an id's single-bit mask for the given word of its block."""
    bit_index = shiftright("digest", 6 * word).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast(LONG), bit_index)


def _bloom_candidate_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return all stored ids found in ``rows``, plus false positives, without shuffling the store.

    The store's id column is scanned in place against a Bloom filter of the incoming ids, which
    stays small enough to broadcast for much larger inputs than the ids themselves.
    """
    num_rows = rows.count()
    if num_rows > MAX_SCREENED_ROWS:
        return stored.select("transaction_id")
    num_blocks = max(num_rows // _IDS_PER_BLOCK, _MIN_BLOCKS)
    masks = {f"word_{word}": _bloom_bit_mask(word) for word in range(_WORDS_PER_BLOCK)}
    # Repartition first: digests are cheaper to shuffle than each task's sparse partial blocks.
    by_block = _hashed(rows, num_blocks).repartition("block").groupBy("block")
    bloom_filter = by_block.agg(
        *(bit_or(mask).alias(name) for name, mask in masks.items())
    )
    candidates = _hashed(stored, num_blocks).join(broadcast(bloom_filter), "block")
    for name, mask in masks.items():
        candidates = candidates.filter(col(name).bitwiseAND(mask) != 0)
    return candidates.select("transaction_id")


def unseen(
    rows: DataFrame, stored: DataFrame, order_by: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Deduplicate ``rows`` and drop ids already in the store. Eagerly counts ``rows``."""
    candidates = _bloom_candidate_ids(rows, stored)
    return deduplicate_by_id(rows, order_by).join(
        candidates, "transaction_id", "left_anti"
    )
