"""Approximations from small mergeable sketches, for queries that are costly to compute exactly."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from cardrisk.analytics.evidence import explode_reasons
from cardrisk.folders import Folder
from cardrisk.functions.times import utc_day
from cardrisk.functions.values import currency_code, is_valid_amount
from cardrisk.operators.groups import join_summary
from cardrisk.schemas import BINARY, DATE, LONG, TEXT, build_schema
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings
from cardrisk.sources.stores import ParquetStore

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_CARD_SKETCH_SCHEMA = build_schema(reason=TEXT, alert_day=DATE, cards=BINARY)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def _build_hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null strings, hashed first as sketches skip empty ones."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def estimate_merchant_reach(feed: DataFrame) -> DataFrame:
    """Estimate distinct cards and users per merchant and day; a null day marks the overall total.

    The total is computed by merging the daily sketches, so the feed is scanned only once.
    """
    daily_sketches = (
        feed.filter(col("merchant").isNotNull())
        .groupBy("merchant", utc_day("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("rows"),
            _build_hll_sketch("card_id").alias("cards"),
            _build_hll_sketch("user_id").alias("users"),
        )
    )
    grouping_sets = [["merchant", "arrival_day"], ["merchant"]]
    return daily_sketches.groupingSets(grouping_sets, "merchant", "arrival_day").agg(
        F.sum("rows").alias("txn_count"),
        _estimate_distinct_count("cards").alias("card_estimate"),
        _estimate_distinct_count("users").alias("user_estimate"),
    )


def estimate_amount_quantiles(
    feed: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Compute the share of large payments and approximate upper amount quantiles per currency."""
    quantiles = percentile_approx(
        "amount", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    large_count = count_if(col("amount") >= settings.amount_threshold)
    return (
        feed.filter(is_valid_amount())
        .groupBy(currency_code().alias("currency"))
        .agg(
            count("*").alias("txn_count"),
            (large_count / count("*")).alias("large_share"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def build_daily_card_sketches(alerts: DataFrame) -> DataFrame:
    """Build one sketch of the alerted ``cards`` per rule and day."""
    card_alerts = explode_reasons(alerts.filter(col("card_id").isNotNull()))
    grouped = card_alerts.groupBy("reason", utc_day("detected_at").alias("alert_day"))
    return grouped.agg(_build_hll_sketch("card_id").alias("cards"))


def estimate_rolling_alerted_cards(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each rule's distinct cards per day and over the last ``days`` from daily sketches.

    A day may have multiple sketches, so late alerts can be handled by appending another one.
    """
    is_current_day = col("age") == 0
    rolling_counts = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("reason", date_add("alert_day", "age").alias("alert_day"))
        .agg(
            _estimate_distinct_count(when(is_current_day, col("cards"))).alias(
                "cards_1d"
            ),
            _estimate_distinct_count("cards").alias(f"cards_{days}d"),
            bool_or(is_current_day).alias("occurs"),
        )
    )
    return rolling_counts.filter("occurs").drop("occurs")


@dataclass(frozen=True)
class IdBloomFilter:
    """A Bloom filter of transaction IDs, stored as a table so it need not fit on a single node.

    All bits for an ID fall in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
    Space-Efficient Bloom Filters", 2007). Building therefore takes one aggregation and lookup one
    join, both on integer keys. At capacity, the false positive rate is about 0.15%.
    """

    IDS_PER_WORD = 3
    BITS_PER_ID = 7

    words: ParquetStore
    word_count: int

    @staticmethod
    def _tables(folder: Folder) -> tuple[ParquetStore, ParquetStore]:
        return (
            ParquetStore(folder / "size", build_schema(word_count=LONG)),
            ParquetStore(folder / "words", build_schema(word=LONG, bits=LONG)),
        )

    @classmethod
    def create(cls, folder: Folder, capacity: int) -> IdBloomFilter:
        """Create a filter for about ``capacity`` IDs, or open the existing one in ``folder``."""
        size_store, _ = cls._tables(folder)
        word_count = lit(capacity // cls.IDS_PER_WORD + 64).alias("word_count")
        size_store.append(
            folder.spark.range(1, numPartitions=1).select(word_count), "size"
        )
        return cls.open(folder)

    @classmethod
    def open(cls, folder: Folder) -> IdBloomFilter:
        """Open an existing filter."""
        size_store, word_store = cls._tables(folder)
        size_row = size_store.read().first()
        if size_row is None:
            raise FileNotFoundError(f"{folder.path} holds no id filter")
        return cls(word_store, size_row.word_count)

    def _hashed(self, ids: DataFrame) -> DataFrame:
        digest = xxhash64("transaction_id", lit("bits"))
        bit_offsets = (
            shiftright(digest, 6 * n).bitwiseAND(63) for n in range(self.BITS_PER_ID)
        )
        one = lit(1).cast(LONG)
        bits = (
            call_function("shiftleft", one, offset.cast("int"))
            for offset in bit_offsets
        )
        return ids.withColumns(
            {
                "word": pmod(xxhash64("transaction_id"), lit(self.word_count)),
                "mask": reduce(lambda a, b: a.bitwiseOR(b), bits),
            }
        )

    def add(self, ids: DataFrame, write_id: str) -> None:
        """Add IDs to the filter."""
        words = self._hashed(ids).groupBy("word").agg(bit_or("mask").alias("bits"))
        self.words.append(words, write_id)

    def screen(self, ids: DataFrame) -> DataFrame:
        """Add a ``maybe_stored`` column: true for every added ID, with rare false positives."""
        words = self.words.read().groupBy("word").agg(bit_or("bits").alias("bits"))
        all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
        result = join_summary(self._hashed(ids), words, ["word"]).withColumn(
            "maybe_stored", all_bits_set
        )
        return result.drop("word", "mask", "bits")
