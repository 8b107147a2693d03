"""Maximum inner product search using one vantage-point tree per shard.

Vectors are rows with an integer ``vec_id`` and an ``embedding``. They are hash-partitioned into
shards and the queries into blocks, both of bounded size. A task keeps one query block in memory and
streams through a group of shards (a ``rack``). Queries are therefore replicated, and their results
shuffled, once per rack rather than once per shard, and each tree search is pruned using the results
from earlier trees.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from cardrisk.llm.batches import from_lists, prepare_workers
from cardrisk.llm.vantage_tree import TopKResults, VantageTree
from cardrisk.operators.groups import top_n_per_key
from cardrisk.workspace import materialize

# Up to this many shards each get their own rack, to preserve parallelism on small tables.
_LEAST_RACKS = 16
_SHARDS_PER_RACK = 32

# Approximate limit on embedding elements per shard or block, regardless of dimensionality.
_NUMBERS_PER_PART = 2**23
_QUERIES_PER_WALK = 4_096

# Maximum tasks per core. Beyond this limit, a task searches several racks sequentially.
_TASKS_PER_CORE = 64

_CELL = ("dimensions", "block", "rack")

# Sentinel shard id that makes queries sort before the vectors in their cell.
_QUERIES = -1


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    valid_vectors = (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(is_valid)
        .dropna()
    )
    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimensions", size("embedding"))


def _count_partitions(vectors: DataFrame, rows_per_partition: int) -> int:
    num_rows, num_elements = vectors.agg(
        F.count("*"), zeroifnull(F.sum("dimensions"))
    ).first()
    return max(num_rows // rows_per_partition, num_elements // _NUMBERS_PER_PART) + 1


def _assign_grid_cells(
    vectors: DataFrame, shards: int, queries: DataFrame, blocks: int
) -> DataFrame:
    """Co-locate each query block with each rack, sorting queries first, then vectors by shard."""

    def assign_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    num_racks = max(math.ceil(shards / _SHARDS_PER_RACK), min(shards, _LEAST_RACKS))
    vector_shards = vectors.withColumns(
        {"shard": assign_bucket(shards), "rack": assign_bucket(shards) % num_racks}
    )
    query_blocks = queries.withColumns(
        {"shard": lit(_QUERIES), "block": assign_bucket(blocks)}
    )
    replicated = vector_shards.withColumn("block", explode_buckets(blocks)).unionByName(
        query_blocks.withColumn("rack", explode_buckets(num_racks))
    )
    # Tasks are CPU-bound, so set their count explicitly rather than let the optimizer size by bytes.
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_racks * blocks, _TASKS_PER_CORE * num_cores)
    partition_id = ((col("block") * num_racks + col("rack")) % num_tasks).cast("int")
    return replicated.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        *_CELL, "shard"
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], int, pa.Table]]:
    """Yield the cell key, shard id and rows of each shard. Batches must already be sorted."""

    def split_batches() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack(
                [batch[name].to_numpy() for name in (*_CELL, "shard")]
            )
            boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield keys[start].tolist(), batch[start:stop]

    for (*cell, shard_id), chunks in groupby(split_batches(), lambda chunk: chunk[0]):
        yield cell, shard_id, pa.Table.from_batches([rows for _, rows in chunks])


def _to_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, _ = from_lists(vectors["embedding"])
    return vectors["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        len(vectors), -1
    )


def _search_cells(
    count: int, factor: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``count`` vectors for every query in each cell."""
    for _, shards in groupby(_iter_shards(batches), lambda shard: shard[0]):
        _, first_shard_id, block = next(shards)
        if first_shard_id != _QUERIES:
            continue
        starts = range(0, len(block), _QUERIES_PER_WALK)
        results = [
            TopKResults(*_to_matrix(block.slice(start, _QUERIES_PER_WALK)), count)
            for start in starts
        ]
        for _, _, rows in shards:
            tree = VantageTree(*_to_matrix(rows))
            for top_k in results:
                tree.search(top_k, factor)
        for top_k in results:
            has_result = top_k.scores > -np.inf
            query_ids = np.repeat(top_k.query_ids, has_result.sum(axis=1))
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "vec_id": top_k.ids[has_result],
                    "score": top_k.scores[has_result],
                }
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    factor: float = 3.0,
    shard_rows: int = 8192,
    block_rows: int = 131_072,
) -> DataFrame:
    """Return the ``count`` nearest vectors for each query.

    The output columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``.
    With a ``factor`` of 1 the search is exact; larger values prune more and may miss neighbours,
    which ``compute_recall`` measures. A query never matches its own id, and ties are broken by the
    smallest id.

    Rows with a null id are ignored, as are vectors that are null, all zeros or contain a null or
    non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Vectors are compared only with queries of the same dimensionality. If either input is empty, so
    is the result.
    """
    if count < 1 or factor < 1:
        raise ValueError("count and factor must be at least 1")
    prepare_workers(vectors.sparkSession)
    vectors = materialize(_prepare_vectors(vectors))
    queries = materialize(_prepare_vectors(queries))
    cells = _assign_grid_cells(
        vectors,
        _count_partitions(vectors, shard_rows),
        queries,
        _count_partitions(queries, block_rows),
    )
    search = partial(_search_cells, count, factor)
    candidates = cells.mapInArrow(search, "query_id long, vec_id long, score double")
    ranked = top_n_per_key(
        candidates, ["query_id"], [desc("score"), col("vec_id")], count
    )
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def compute_recall(found: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``found``, or 1 if there are none."""
    hits = found.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
