"""Connected components and community detection by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cardrisk.graph.arcs import join_node_attributes
from cardrisk.workspace import IterationTable, materialize


def _contract_arcs(arcs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace both endpoints of each arc with their group IDs."""
    for endpoint in ("src", "dst"):
        arcs = (
            join_node_attributes(arcs, endpoint, groups, group="group")
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    return arcs


def _compose_groupings(groupings: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's final group by composing the groupings, starting with the last (smallest)."""
    composed = groupings[-1]
    for grouping in reversed(groupings[:-1]):
        joined = join_node_attributes(grouping, "group", composed, later="group")
        composed = joined.select("node", coalesce("later", "group").alias("group"))
    return composed


def connected_components(arcs: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``group`` that identifies its connected component.

    Each node merges into the node with the lowest hash within two hops (Lacki, Mirrokni and Wlodarczyk,
    "Connected Components at Scale via Local Contractions", 2018). The graph shrinks by a constant
    factor per iteration, regardless of its diameter.
    """
    arcs_table, groupings = IterationTable(), []
    arcs = arcs_table.replace(arcs)
    while True:
        min_hash_group = min_by("group", xxhash64("group", lit(len(groupings)))).alias(
            "group"
        )
        node = col("src").alias("node")
        neighbourhoods = arcs.select("src", explode(array("src", "dst")).alias("group"))
        one_hop_min = neighbourhoods.groupBy(node).agg(min_hash_group)
        candidates = (
            join_node_attributes(arcs, "dst", one_hop_min, group="group")
            .select(node, "group")
            .union(one_hop_min)
        )
        groupings.append(materialize(candidates.groupBy("node").agg(min_hash_group)))
        cross_group_arcs = _contract_arcs(arcs, groupings[-1]).filter(
            col("src") != col("dst")
        )
        arcs = arcs_table.replace(cross_group_arcs.distinct())
        if not arcs_table.count:
            return _compose_groupings(groupings)


def _find_best_neighbours(arcs: DataFrame, min_affinity: float) -> DataFrame:
    """Return each ``node`` with its highest-affinity eligible neighbour, or null if there is none."""
    volumes = arcs.groupBy(col("src").alias("node")).agg(
        F.sum("weight").cast("double").alias("volume")
    )
    with_volumes = join_node_attributes(
        join_node_attributes(arcs, "src", volumes, own="volume"),
        "dst",
        volumes,
        other="volume",
    )
    volume_product = col("own") * col("other")
    affinity = col("weight") / sqrt(volume_product)
    improves_modularity = (
        col("weight") > volume_product / arcs.agg(F.sum("weight")).scalar()
    )
    is_eligible = (
        (col("src") != col("dst")) & improves_modularity & (affinity >= min_affinity)
    )
    # The rank is symmetric, so a locally best arc is always selected by both of its endpoints.
    rank = struct(affinity, xxhash64(least("src", "dst"), greatest("src", "dst")))
    return with_volumes.groupBy(col("src").alias("node")).agg(
        max_by("dst", when(is_eligible, rank)).alias("favourite")
    )


def _select_merges(best_neighbours: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` the ``group`` it merges into in one iteration.

    Mutual best neighbours merge, along with any node whose best neighbour is in the pair. Mutual
    pairs are rare when affinities form a gradient, so the remaining nodes use random-mate
    contraction: each node is randomly a leader or not, and a non-leader joins its best neighbour if
    that neighbour is a leader. About a quarter of them merge per iteration, regardless of topology.
    """
    mutual_pairs = (
        join_node_attributes(
            best_neighbours, "favourite", best_neighbours, returned="favourite"
        )
        .filter(col("returned") == col("node"))
        .select("node", least("node", "favourite").alias("pair"))
    )
    with_pairs = join_node_attributes(
        best_neighbours, "favourite", mutual_pairs, pair="pair"
    )
    is_leader, neighbour_is_leader = (
        xxhash64(endpoint, lit(seed)) < 0 for endpoint in ("node", "favourite")
    )
    leader_group = when(
        ~is_leader & neighbour_is_leader, coalesce("its_pair", "favourite")
    )
    group = coalesce("pair", leader_group, "node").alias("group")
    return join_node_attributes(
        with_pairs, "favourite", with_pairs, its_pair="pair"
    ).select("node", group)


def detect_communities(arcs: DataFrame, min_affinity: float = 0.05) -> DataFrame:
    """Label each ``node`` with a community ``group``, given arcs with a ``weight`` column.

    Two groups may merge if their edge weight is higher than expected by chance, which increases
    modularity, and their affinity (weight divided by the geometric mean of their volumes) is at
    least ``min_affinity``. The affinity check doesn't weaken as the graph grows, and it prevents
    hubs from merging unrelated nodes. Iteration stops when no more groups can merge.
    """
    arcs_table = IterationTable()
    neighbours_table = IterationTable()
    groupings = []
    while True:
        arcs = arcs_table.replace(arcs)
        best_neighbours = neighbours_table.replace(
            _find_best_neighbours(arcs, min_affinity), isnotnull("favourite")
        )
        if not neighbours_table.count:
            return _compose_groupings(
                groupings
                or [best_neighbours.select("node", col("node").alias("group"))]
            )
        groupings.append(materialize(_select_merges(best_neighbours, len(groupings))))
        grouped_arcs = _contract_arcs(arcs, groupings[-1]).groupBy("src", "dst")
        arcs = grouped_arcs.agg(F.sum("weight").alias("weight"))
