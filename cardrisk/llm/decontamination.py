"""Detect documents that contain a benchmark item, even with its sentences reordered.

Words are lowercased alphanumeric runs, and a seed is an n-gram of ``min_match`` words. A single
scan reduces each document to an excerpt: the spans whose seeds may occur in the benchmark. Excerpts
are joined to items on seed, and pairs that share enough seeds are verified by greedy string tiling.
Document text is never shuffled, and the benchmark can be any size because only a bitmap of bounded
size is broadcast.

A document may contain the entire benchmark, so its candidate items are hashed into buckets (the
``lane`` column). Each bucket gets one copy of the excerpt, and each item is tiled against only the
words covered by its own seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardrisk.llm.batches import (
    BATCH_BYTES,
    from_lists,
    map_texts,
    offsets_to_row_indices,
    concat_ranges,
    iter_slices,
    to_lists,
)
from cardrisk.llm.columns import digest, document_key, row_key, sanitize_text
from cardrisk.llm.tiling import Tile, greedy_tiles
from cardrisk.llm.words import hash_alphanumeric_words, compute_rolling_hashes
from cardrisk.operators.groups import join_summary, join_salted
from cardrisk.workspace import materialize, settled

_BITS_PER_SEED = 1024
_MAX_BITMAP_BITS = 2**28

# A seed found in more items than this is treated as boilerplate, such as a common question prefix.
_STOCK_ITEMS = 16

_ITEMS_PER_LANE = 2_048

_EXCERPT = "document binary, doc_id long, seeds array<long>, words array<long>, places array<int>"
_TILES = pa.list_(
    pa.struct(dict.fromkeys(("item_start", "doc_start", "length"), pa.int32()))
)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for flagging a benchmark item as leaked.

    Tiles have at least ``min_match`` words, so shorter items are never flagged. Together, the tiles
    must cover at least ``min_coverage`` of an item and at least ``min_words`` words (or the whole
    item, if it is shorter).
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )

    def needed(self, word_count: Column) -> Column:
        """Return the number of words that must be covered for an item to count as leaked."""
        ratio = Fraction(self.min_coverage).limit_denominator(10_000)
        min_by_ratio = ceil(
            word_count.cast("long") * ratio.numerator / ratio.denominator
        )
        return greatest(min_by_ratio, least(word_count, lit(self.min_words)))


def _prepare_benchmark_items(benchmark: DataFrame, config: TilingConfig) -> DataFrame:
    """Deduplicate items and compute their ``item_words``, ``seeds`` and ``needed`` word count."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        words, offsets = hash_alphanumeric_words(texts)
        words_per_item = np.split(words, offsets[1:-1])
        seeds = [
            compute_rolling_hashes(hashes, config.min_match).view(np.int64)
            for hashes in words_per_item
        ]
        fields = [
            to_lists(words.view(np.int64), offsets),
            pa.array(seeds, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["item_words", "seeds"])

    words = map_texts(
        benchmark.sparkSession, hash_texts, "item_words array<long>, seeds array<long>"
    )
    item_key = row_key("item_id", digest(col("text")))
    return (
        benchmark.select("item_id", sanitize_text().alias("text"))
        .distinct()
        .select(item_key.alias("item"), "item_id", words.alias("w"))
        .select(
            "item",
            "item_id",
            "w.*",
            config.needed(size("w.item_words")).alias("needed"),
        )
        .filter(size("seeds") > 0)
    )


def _build_seed_bitmap(items: DataFrame, seed_count: int) -> np.ndarray:
    """Build a byte-packed bitmap with one bit set per seed, indexed by the seed's low bits."""
    num_bits = min(
        2 ** (_BITS_PER_SEED * (seed_count + 1)).bit_length(), _MAX_BITMAP_BITS
    )
    bit_indices = items.select(explode("seeds")).select(
        pmod("col", lit(num_bits)).alias("place")
    )
    mask = expr("bit_or(shiftleft(1L, int(place % 64)))")
    masks_by_index = bit_indices.groupBy(shiftright("place", 6)).agg(mask).toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[masks_by_index[0].to_numpy()] = masks_by_index[1].to_numpy()
    return bitmap.view(np.uint8)


def _extract_covered_words(
    words: np.ndarray, seed_starts: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words covered by the seeds at ``seed_starts``, along with their positions.

    A zero sentinel separates non-adjacent spans so that no tile can cross the omitted words.
    """
    positions = np.unique(seed_starts[:, None] + np.arange(min_match))
    gaps = np.flatnonzero(np.diff(positions) > 1)
    return np.insert(words[positions], gaps + 1, 0), np.insert(
        positions, gaps + 1, positions[gaps]
    )


def _extract_excerpts(
    texts: pa.Array, bitmap: np.ndarray, min_match: int
) -> dict[str, pa.Array]:
    """Return each text's ``seeds`` found in the bitmap, their ``words`` and the word positions."""
    words, offsets = hash_alphanumeric_words(texts)
    seeds = compute_rolling_hashes(words, min_match)
    row_indices = offsets_to_row_indices(offsets)
    bit_indices = (seeds & np.uint64(8 * len(bitmap) - 1)).view(np.int64)
    hits = np.flatnonzero(bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1)
    hits = hits[row_indices[hits] == row_indices[hits + min_match - 1]]
    covered_words, positions = _extract_covered_words(words, hits, min_match)
    excerpt_offsets = np.searchsorted(positions, offsets)
    return {
        "seeds": to_lists(seeds[hits].view(np.int64), np.searchsorted(hits, offsets)),
        "words": to_lists(covered_words.view(np.int64), excerpt_offsets),
        "places": to_lists(
            (positions - offsets[row_indices[positions]]).astype(np.int32),
            excerpt_offsets,
        ),
    }


def _find_candidate_docs(
    docs: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return one excerpt per distinct document, dropping those too short to match any item."""
    seed_count, min_needed = items.agg(F.sum(size("seeds")), F.min("needed")).first()
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(items, seed_count or 0)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_slices(batch["text"], 2 * BATCH_BYTES):
                keys = {
                    key: batch[key].slice(offset, len(texts))
                    for key in ("document", "doc_id")
                }
                excerpts = pa.record_batch(
                    keys | _extract_excerpts(texts, bitmap.value, min_match)
                )
                yield excerpts.filter(
                    excerpts["words"].value_lengths().to_numpy() >= (min_needed or 1)
                )
                offset += len(texts)

    keyed_docs = docs.select(
        document_key().alias("document"),
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
    )
    return keyed_docs.mapInArrow(scan_partition, _EXCERPT).dropDuplicates(["document"])


def _build_seed_index(items: DataFrame, min_match: int) -> DataFrame:
    """Build an inverted index with one row per ``item`` and ``seed``.

    ``cover`` is an upper bound on the words that the seed covers, and ``missing`` is the number of
    words that the item's indexed seeds must cover.

    Boilerplate seeds would cross join all items and documents that contain them. Unless they can
    reach an item's threshold on their own, they are assumed to match and the item is joined only on
    its other seeds.
    """
    seeds = items.select("item", "needed", posexplode("seeds").alias("start", "seed"))
    item_counts = seeds.groupBy("seed").agg(count_distinct("item").alias("holders"))
    seeds = join_summary(seeds, item_counts, ["seed"], "inner")
    is_boilerplate = col("holders") > _STOCK_ITEMS
    word_position = explode(sequence("start", col("start") + min_match - 1)).alias(
        "word"
    )
    boilerplate_counts = (
        seeds.filter(is_boilerplate)
        .select("item", word_position)
        .distinct()
        .groupBy("item")
        .count()
    )
    remaining = col("needed") - zeroifnull("count")
    missing = when(remaining > 0, remaining).otherwise(col("needed")).alias("missing")
    indexed_seeds = seeds.join(boilerplate_counts, "item", "left").filter(
        ~is_boilerplate | (remaining <= 0)
    )
    return indexed_seeds.groupBy("item", "seed", missing).agg(
        (count("*") * min_match).alias("cover")
    )


def _batch_candidate_pairs(
    pairs: DataFrame, items: DataFrame, candidate_docs: DataFrame
) -> DataFrame:
    """Return one row per document bucket, with the excerpt and a bounded list of ``items``."""
    pair_counts = pairs.groupBy("document").count()
    num_buckets = ceil(col("count") / _ITEMS_PER_LANE)
    bucketed_items = (
        join_salted(
            join_salted(pairs, items, ["item"]), pair_counts, ["document"], size="count"
        )
        .groupBy("document", pmod(xxhash64("item"), num_buckets).alias("lane"))
        .agg(collect_list(struct("item_id", "needed", "item_words")).alias("items"))
    )
    bucket_ids = explode(sequence(lit(0), num_buckets - 1))
    replicated_docs = candidate_docs.join(pair_counts, "document").withColumn(
        "lane", bucket_ids
    )
    return bucketed_items.join(replicated_docs, ["document", "lane"])


def _tile_items(
    items: pa.Array, words: np.ndarray, places: np.ndarray, min_match: int
) -> Iterator[list[Tile]]:
    """Yield each item's tiles in one excerpt, sorting the excerpt's seeds only once."""
    seeds = compute_rolling_hashes(words.view(np.uint64), min_match)
    order = np.argsort(seeds)
    item_words, offsets = from_lists(items)
    for item in np.split(item_words, offsets[1:-1]):
        item_seeds = np.unique(compute_rolling_hashes(item.view(np.uint64), min_match))
        starts, stops = (
            np.searchsorted(seeds, item_seeds, side, order)
            for side in ("left", "right")
        )
        covered_words, indices = _extract_covered_words(
            words, order[concat_ranges(starts, stops - starts)], min_match
        )
        tiles = greedy_tiles(item.tolist(), covered_words.tolist(), min_match)
        yield [(i, places[indices[j]], length) for i, j, length in tiles]


def _tiles_column(min_match: int) -> Column:
    """Return a column with the list of tiles for each of a bucket's ``items``."""

    def compute_tiles(
        item_words: pa.Array, words: pa.Array, places: pa.Array
    ) -> pa.Array:
        tiles_per_row = (
            _tile_items(
                items.values,
                excerpt.values.to_numpy(),
                positions.values.to_numpy(),
                min_match,
            )
            for items, excerpt, positions in zip(item_words, words, places)
        )
        return pa.array(list(map(list, tiles_per_row)), pa.list_(_TILES))

    return_type = from_arrow_type(pa.list_(_TILES))
    return arrow_udf(compute_tiles, return_type)("items.item_words", "words", "places")


@settled
def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    items = materialize(_prepare_benchmark_items(benchmark, config))
    candidate_docs = materialize(_find_candidate_docs(docs, items, config.min_match))
    seeds = candidate_docs.select(
        "document", explode(array_distinct("seeds")).alias("seed")
    )
    candidate_pairs = materialize(
        join_salted(seeds, _build_seed_index(items, config.min_match), ["seed"])
        .groupBy("document", "item")
        .agg((F.sum("cover") >= F.max("missing")).alias("possible"))
        .filter("possible")
    )
    id_columns = ("document", "doc_id", "item_id")
    tiled_pairs = materialize(
        _batch_candidate_pairs(candidate_pairs, items.drop("seeds"), candidate_docs)
        .withColumn("tiles", _tiles_column(config.min_match))
        .select("document", "doc_id", inline_outer(arrays_zip("items", "tiles")))
        .select("document", "doc_id", "items.*", "tiles")
        .select(*id_columns, "needed", size("item_words").alias("size"), "tiles")
    )
    covered_count = aggregate("tiles", lit(0), lambda acc, tile: acc + tile["length"])
    leaks = tiled_pairs.filter(covered_count >= col("needed"))
    return leaks.select(
        *id_columns, (covered_count / col("size")).alias("coverage"), "tiles"
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` of each benchmark leak.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tile offsets and lengths are in words.
    Null or empty texts on either side produce no matches, nor does an empty table. Null ids are
    reported as null, and rows with the same id and text are deduplicated.
    """
    return _compute_leaks(docs, benchmark, config).drop("document")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and leaked item count (``n_items``).

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by
    the smallest id. They are null and 0 for uncontaminated rows.
    """
    top_item_id = F.min(struct(-col("coverage"), "item_id"))["item_id"].alias("item_id")
    leaks_by_doc = _compute_leaks(docs, benchmark, config).groupBy("document")
    summary = leaks_by_doc.agg(
        count("*").alias("n_items"), top_item_id, F.max("coverage").alias("coverage")
    )
    doc_stats = docs.select(document_key().alias("document"), "doc_id").join(
        summary, "document", "left"
    )
    is_contaminated = col("n_items").isNotNull().alias("contaminated")
    report = doc_stats.select(
        "doc_id", is_contaminated, "n_items", "item_id", "coverage"
    )
    return report.fillna(0, ["n_items", "coverage"])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop rows that leak a benchmark item, leaving the columns unchanged."""
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("document"))
    return keyed_docs.join(
        _compute_leaks(docs, benchmark, config), "document", "left_anti"
    ).select("row.*")
