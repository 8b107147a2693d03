"""Jaccard similarity join over word shingles, with no false negatives.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text's shingle set holds
the 64-bit hashes of its distinct n-grams of ``length`` words; a shorter text is a single shingle.
Two texts match if their Jaccard similarity is at least ``threshold``. Null and blank texts have an
empty set and never match.

Only texts that share a signature can match. Large near-duplicate clusters avoid all-pairs
comparison as follows:

1. Each text is verified against one representative, its hub. Texts that match the same hub form a
   verified family, which needs no internal comparisons. The rest form the hub's unverified family.
2. Families are partitioned into blocks of bounded size. When two families share a signature, the
   blocks of the smaller are verified against the first block of the larger. This fully resolves all
   small families.
3. Texts in or adjacent to large families are regrouped by the matches found so far, and all blocks
   that share a signature but not a group are verified against each other.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_sort,
    bit_get,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from cardrisk.graph.arcs import to_bidirectional_arcs, join_node_attributes
from cardrisk.graph.grouping import connected_components
from cardrisk.llm.batches import from_lists, factorize, offsets_to_row_indices
from cardrisk.llm.columns import digest, document_key, row_key, sanitize_text
from cardrisk.llm.shingle_index import index_texts
from cardrisk.operators.groups import first_per_key, join_salted
from cardrisk.session import session_settings
from cardrisk.workspace import materialize, settled

# Target number of tokens per block. Each set counts as at least _LEAST_TOKENS tokens.
BLOCK_TOKENS = 2**19
_LEAST_TOKENS = 512
_CELLS_PER_PRODUCT = 2**22

# Every step is materialized to a table, so shuffle files can be deleted before garbage collection.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _is_similar[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, threshold: Fraction
) -> T:
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def _build_postings(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``node``, ``signature``) postings that could produce a match.

    ``leader`` is the smallest node with that signature.
    """
    signatures = texts.select(
        "node", "size", "shared", explode("signatures").alias("signed")
    )
    postings = signatures.withColumns(
        {"signature": shiftright("signed", 1), "marked": bit_get("signed", lit(0)) == 1}
    )
    signature_stats = postings.groupBy("signature").agg(
        F.min("node").alias("leader"),
        F.count("*").alias("holders"),
        F.min("size").alias("least"),
        bool_or("marked").alias("open"),
    )
    candidates = join_salted(
        postings, signature_stats.filter("holders > 1 AND open"), ["signature"]
    )
    can_meet_threshold = _is_similar(
        col("shared"), col("size") + col("least"), threshold
    )
    return candidates.filter(can_meet_threshold).select(
        "node", "signature", "marked", "leader"
    )


def _select_token_sets(texts: DataFrame) -> DataFrame:
    return texts.filter(size("tokens") > 0).select("node", "tokens", "size")


def _assign_families(
    texts: DataFrame, postings: DataFrame, threshold: Fraction | None
) -> DataFrame:
    """Return each candidate ``node`` with its ``size``, ``family`` and initial ``group``.

    A node that matches its hub uses the hub as both family and group. Otherwise, or if
    ``threshold`` is None, it gets a singleton group and joins the hub's unverified family, which
    has a negative id.
    """
    hubs = materialize(postings.groupBy("node").agg(F.min("leader").alias("hub")))
    matches_hub = lit(False)
    if threshold is not None:
        hubs = join_salted(
            hubs,
            _select_token_sets(texts).toDF("hub", "hub_tokens", "hub_size"),
            ["hub"],
        )
        overlap = size(array_intersect("tokens", "hub_tokens")).cast("long")
        matches_hub = _is_similar(overlap, col("size") + col("hub_size"), threshold)
    family = when(matches_hub, col("hub")).otherwise(-1 - col("hub"))
    members = hubs.join(_select_token_sets(texts), "node").select(
        "node", "size", family.alias("family")
    )
    return members.withColumn("group", expr("if(family < 0, node, family)"))


def _count_blocks(members: DataFrame, key: str) -> DataFrame:
    """Return the number of blocks needed for each value of ``key``."""
    total_tokens = F.sum(greatest("size", lit(_LEAST_TOKENS)))
    return members.groupBy(key).agg(ceil(total_tokens / BLOCK_TOKENS).alias("slices"))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``group`` and ``block``, a hash partition of its family."""
    block = struct("family", "slices", pmod(xxhash64("node"), "slices").alias("slice"))
    with_block_counts = join_salted(
        members, _count_blocks(members, "family"), ["family"]
    )
    return materialize(with_block_counts.select("node", "group", block.alias("block")))


def _find_block_pairs(
    postings: DataFrame, blocks: DataFrame, first_only: bool = False
) -> DataFrame:
    """Return each ``pair`` of blocks that share a signature, except within a verified family.

    With ``first_only``, only the first block of the larger family is used. Blocks are joined to
    families before expanding to those families' blocks, so excluded pairs are never generated.
    """
    block_postings = postings.join(blocks, "node").groupBy("signature", "block")
    block_postings = materialize(
        block_postings.agg(
            bool_or("marked").alias("marked"), F.count("*").alias("holders")
        )
    )
    candidates = block_postings.filter(
        "block.slice = 0" if first_only else "marked"
    ).select(
        "signature",
        "block.family",
        "block.slices",
        struct("block", "marked").alias("mate"),
    )
    needs_comparison = (col("block.family") != col("family")) | (col("family") < 0)
    if first_only:
        needs_comparison &= col("block.slices") <= col("slices")
    pair = array_distinct(array_sort(array("block", "mate.block")))
    return (
        block_postings.join(candidates.drop("mate").distinct(), "signature")
        .filter(needs_comparison)
        .join(candidates, ["signature", "family"])
        .filter("(marked OR mate.marked) AND (block <> mate.block OR holders > 1)")
        .select(pair.alias("pair"))
        .distinct()
    )


def _regroup_large_families(
    postings: DataFrame, blocks: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the members that share a signature with a multi-block family, with new family ids.

    Each multi-block group becomes a verified family. The rest are pooled into unverified families.
    """
    unverified_family = least("block.family", -1 - col("block.family"))
    large_family_postings = postings.join(blocks.filter("block.slices > 1"), "node")
    pools = large_family_postings.groupBy("signature").agg(
        F.min(unverified_family).alias("pool")
    )
    pools_by_node = join_salted(postings, pools, ["signature"]).groupBy("node")
    affected_members = materialize(
        members.join(pools_by_node.agg(F.min("pool").alias("pool")), "node")
    )
    with_block_counts = join_salted(
        affected_members, _count_blocks(affected_members, "group"), ["group"]
    )
    family = when(col("slices") > 1, col("group")).otherwise(col("pool"))
    return materialize(
        with_block_counts.select("node", "size", "group", family.alias("family"))
    )


def _compute_intersection_sizes(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the sets selected by masks ``left`` and ``right``."""
    tokens, offsets = from_lists(sets)
    row_indices, (uniques, codes) = offsets_to_row_indices(offsets), factorize(tokens)
    left_counts, right_counts = (
        np.bincount(codes, mask[row_indices], len(uniques)) for mask in (left, right)
    )
    is_shared = (left_counts > 0) & (right_counts > 0) & (np.bincount(codes) > 1)
    shared_indices = np.flatnonzero(is_shared[codes])
    row_indices, col_indices = (
        row_indices[shared_indices],
        (np.cumsum(is_shared) - 1)[codes[shared_indices]],
    )
    overlaps = np.zeros((left.sum(), right.sum()), np.int64)
    chunk_width = _CELLS_PER_PRODUCT // len(sets)
    for start in range(0, is_shared.sum(), chunk_width):
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_width)
        incidence = np.zeros(
            (len(sets), col_indices[in_chunk].max() - start + 1), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _select_spanning_edges(
    firsts: np.ndarray, seconds: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of a small subset of edges that preserves connectivity.

    ``firsts`` and ``seconds`` hold the edge endpoints in a graph of ``count`` nodes. Each pass
    selects at most one outgoing edge per component.
    """
    parent = np.arange(count)
    selected = []
    cross_edges = np.arange(len(firsts))
    while len(cross_edges):
        low, high = np.sort(
            [parent[firsts[cross_edges]], parent[seconds[cross_edges]]], axis=0
        )
        min_edge_keys = np.full(count, count * len(firsts))
        np.minimum.at(min_edge_keys, high, low * len(firsts) + cross_edges)
        merged_roots = np.flatnonzero(min_edge_keys < count * len(firsts))
        parent[merged_roots], edges = np.divmod(
            min_edge_keys[merged_roots], len(firsts)
        )
        selected.append(edges)
        while (parent != parent[parent]).any():
            parent = parent[parent]
        cross_edges = cross_edges[
            parent[firsts[cross_edges]] != parent[seconds[cross_edges]]
        ]
    return np.concatenate([cross_edges, *selected])


def _verified(
    pairs: DataFrame,
    blocks: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    every: bool = False,
) -> DataFrame:
    """Verify each pair of blocks and return edges between the groups of matching texts.

    Return all edges if ``every`` is set, otherwise only enough to preserve connectivity.
    """

    def verify_block_pair(rows: pa.Table) -> pa.Table:
        groups, sizes, side = (
            rows[name].to_numpy() for name in ("group", "size", "side")
        )
        left, right = side == 0, side == side.max()
        overlaps = _compute_intersection_sizes(rows["tokens"], left, right)
        size_sums = sizes[left, None] + sizes[right]
        is_match = _is_similar(overlaps, size_sums, threshold)
        i, j = np.nonzero(is_match if side.any() else np.triu(is_match, 1))
        if not every:
            selected = _select_spanning_edges(
                np.flatnonzero(left)[i], np.flatnonzero(right)[j], len(rows)
            )
            i, j = i[selected], j[selected]
        similarity = overlaps[i, j] / (size_sums[i, j] - overlaps[i, j])
        return pa.table(
            {"src": groups[left][i], "dst": groups[right][j], "similarity": similarity}
        )

    pair_blocks = pairs.select("pair", posexplode("pair").alias("side", "block"))
    pair_members = pair_blocks.join(blocks, "block").join(
        _select_token_sets(texts), "node"
    )
    udf_input = pair_members.select(
        to_json("pair").alias("pair"), "side", "group", "size", "tokens"
    )
    return udf_input.groupBy("pair").applyInArrow(
        verify_block_pair, "src long, dst long, similarity double"
    )


def _merge_linked_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each member's ``group`` with its connected component in ``edges``."""
    arcs = to_bidirectional_arcs(
        edges.select("src", "dst").filter("src <> dst").distinct()
    )
    components = connected_components(arcs).toDF("group", "new")
    merged = join_salted(members, components, ["group"], "left")
    return merged.withColumn("group", coalesce("new", "group")).drop("new")


def _compute_groups(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each candidate ``node`` with its final ``group``."""
    postings = materialize(_build_postings(texts, threshold))
    members = materialize(_assign_families(texts, postings, threshold))
    blocks = _assign_blocks(members)
    edges = _verified(
        _find_block_pairs(postings, blocks, first_only=True), blocks, texts, threshold
    )
    # A hub may itself have matched another hub.
    hubs = members.join(
        members.select("group").distinct().toDF("node"), "node", "left_semi"
    )
    members = _merge_linked_groups(
        members, edges.select("src", "dst").union(hubs.select("node", "group"))
    )
    if not blocks.filter("block.slices > 1").isEmpty():
        members = materialize(members)
        blocks = _assign_blocks(_regroup_large_families(postings, blocks, members))
        edges = _verified(_find_block_pairs(postings, blocks), blocks, texts, threshold)
        members = _merge_linked_groups(members, edges)
    return members.select("node", "group")


def _validate_parameters(length: int, threshold: float) -> Fraction:
    if length < 1 or not 0.5 <= threshold <= 1:
        raise ValueError("length must be positive, and threshold from 0.5 to 1")
    return Fraction(threshold).limit_denominator(10_000)


@settled
def _group_texts(docs: DataFrame, length: int, threshold: Fraction) -> DataFrame:
    """Return each distinct text's ``digest``, ``copies``, ``size``, ``first_id`` and ``head``.

    ``head`` identifies the representative of the text's group.
    """
    with session_settings(docs.sparkSession, _FREE_SHUFFLES):
        texts = materialize(index_texts(docs, length, threshold))
        sort_key = struct(
            isnull("first_id").alias("nameless"), "first_id", "digest"
        ).alias("own")
        group = coalesce("group", "node").alias("group")
        grouped_texts = texts.join(_compute_groups(texts, threshold), "node", "left")
        members = materialize(grouped_texts.select("copies", "size", sort_key, group))
    representatives = members.groupBy("group").agg(F.min("own").alias("head"))
    return join_salted(members, representatives, ["group"]).select(
        "own.*", "copies", "size", "head"
    )


def find_similarity_groups(
    docs: DataFrame, length: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Duplicate rows are
    preserved, and rows with the same id but different text are separate documents. Rows with a null
    id are matched normally; a component with only null ids gets a null ``component_id``. Empty
    input produces empty output.
    """
    texts = _group_texts(docs, length, _validate_parameters(length, threshold))
    doc_digests = docs.select(
        col("doc_id").cast("long"), digest(sanitize_text()).alias("digest")
    )
    component_id = when(col("size") > 0, col("head.first_id")).otherwise(col("doc_id"))
    return join_salted(doc_digests, texts, ["digest"], size="copies").select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, length: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each similarity group, leaving the columns unchanged.

    Rows with null or blank text are always kept. Among other rows with the same id and text, the
    choice is arbitrary.
    """
    texts = _group_texts(docs, length, _validate_parameters(length, threshold))
    representatives = texts.filter(
        (col("digest") == col("head.digest")) & (col("size") > 0)
    )
    keys_to_keep = representatives.select(
        row_key("first_id", col("digest")).alias("document")
    )
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("document"))
    deduplicated = first_per_key(
        keyed_docs.join(keys_to_keep, "document", "left_semi"), ["document"], [lit(0)]
    )
    blank_docs = keyed_docs.filter(
        ~sanitize_text("row.text").rlike(r"[^\x20\x09-\x0D]")
    )
    return deduplicated.select("row.*").union(blank_docs.select("row.*"))


@settled
def similar_pairs(
    docs: DataFrame, length: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` for each matching pair of distinct texts.

    A text is identified by the smallest id among its exact duplicates. The output is quadratic in
    the size of a near-duplicate group, so prefer ``find_similarity_groups`` if groups are enough.
    """
    exact_threshold = _validate_parameters(length, threshold)
    with session_settings(docs.sparkSession, _FREE_SHUFFLES):
        texts = materialize(index_texts(docs, length, exact_threshold))
        postings = materialize(_build_postings(texts, exact_threshold))
        blocks = _assign_blocks(materialize(_assign_families(texts, postings, None)))
        edges = _verified(
            _find_block_pairs(postings, blocks),
            blocks,
            texts,
            exact_threshold,
            every=True,
        )
    id_pairs = join_node_attributes(
        join_node_attributes(edges, "src", texts, one="first_id"),
        "dst",
        texts,
        other="first_id",
    )
    sorted_ids = sort_array(array("one", "other"))
    return id_pairs.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "similarity"
    )
