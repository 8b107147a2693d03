"""Graph propagation algorithms: shortest paths, 2-core pruning and diffusion."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stack, struct, zeroifnull

from cardrisk.graph.arcs import compute_degrees, join_node_attributes, remove_nodes
from cardrisk.workspace import IterationTable, materialize, materialize_counted

# Use simple leaf pruning while an iteration removes at least this fraction of the arcs.
_BRISK_PRUNING = 0.15
_JUMPS_PER_PASS = 3
_STEPS_PER_PASS = 4
_PASSES_PER_MERGE = 8


def _find_chain_ends(chain_nodes: DataFrame) -> DataFrame:
    """For each degree-2 node, find the first node outside ``chain_nodes`` in both directions.

    Returns ``node``, ``end`` and ``steps``. Pointer jumping keeps the number of iterations
    logarithmic in the chain length. On a cycle, ``end`` is just a node of the cycle that is
    ``steps`` hops away.
    """
    directions = stack(lit(2), "least", "greatest", "greatest", "least").alias(
        "behind", "end"
    )
    first_step = {"last": col("node"), "steps": lit(1).cast("long")}
    walks = chain_nodes.select("node", directions).withColumns(first_step)
    table = IterationTable()
    while True:
        prev_active_count = table.count
        jumps = walks.select(
            col("node").alias("end"),
            col("behind").alias("last"),
            struct("last", "end", "steps").alias("onward"),
        )
        for _ in range(_JUMPS_PER_PASS):
            walks = walks.join(jumps, ["end", "last"], "left").select(
                "node",
                "behind",
                coalesce("onward.end", "end").alias("end"),
                coalesce("onward.last", "last").alias("last"),
                (col("steps") + zeroifnull("onward.steps")).alias("steps"),
                col("onward").isNotNull().alias("moving"),
            )
        walks = table.replace(walks, col("moving"))
        # Each iteration finishes some walks per chain, so an unchanged count means only cycles remain.
        if table.count in (0, prev_active_count):
            return walks.select("node", "end", "steps")


def compute_two_core(arcs: DataFrame) -> DataFrame:
    """Return the arcs of the largest subgraph in which every node has at least two neighbours.

    Leaves are pruned iteratively. Once progress slows, each leaf is removed with its entire chain.
    """
    arc_table = IterationTable()
    node_table = IterationTable()
    arcs = arc_table.replace(arcs)
    while True:
        nodes = node_table.replace(compute_degrees(arcs), col("degree") == 1)
        leaf_count = node_table.count
        if not leaf_count:
            return arcs
        to_remove = leaves = nodes.filter(col("degree") == 1).select("node")
        if 2 * leaf_count < _BRISK_PRUNING * arc_table.count:
            walks = _find_chain_ends(nodes.filter(col("degree") == 2))
            to_remove = leaves.union(
                join_node_attributes(walks, "end", leaves, "left_semi").select("node")
            )
        arcs = arc_table.replace(remove_nodes(arcs, to_remove))


def find_nearest_sources(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` to it.

    Ties resolve to the smallest source. Arcs leaving the frontier are relaxed until convergence.
    Shortcuts from the ends of each chain to all its nodes cover a chain of any length in one step.

    Each iteration materializes only the rows it improved. These deltas are merged periodically to
    keep the query plan small.
    """
    arcs = materialize(arcs)
    connected_sources = (
        sources.select("node")
        .distinct()
        .join(compute_degrees(arcs), "node", "left_semi")
    )
    sources = materialize(connected_sources)

    def find_non_source_nodes(graph: DataFrame, degree: int) -> DataFrame:
        return (
            compute_degrees(graph)
            .filter(col("degree") == degree)
            .join(sources, "node", "left_anti")
        )

    pruned_arcs = remove_nodes(arcs, find_non_source_nodes(arcs, 1).select("node"))
    shortcuts = _find_chain_ends(
        materialize(find_non_source_nodes(pruned_arcs, 2))
    ).toDF("dst", "src", "steps")
    weighted_arcs = arcs.withColumn("steps", lit(1)).unionByName(shortcuts)

    def select_nearest(distances: DataFrame) -> DataFrame:
        best = F.min(struct("distance", "source", "improved")).alias("best")
        return distances.groupBy("node").agg(best).select("node", "best.*")

    def propagate(distances: DataFrame) -> DataFrame:
        reached = join_node_attributes(
            weighted_arcs, "src", distances, "inner", so_far="distance", source="source"
        )
        return reached.select(
            col("dst").alias("node"),
            (col("so_far") + col("steps")).alias("distance"),
            "source",
            lit(True).alias("improved"),
        )

    frontier = sources.withColumns(
        {"distance": lit(0).cast("long"), "source": col("node")}
    )
    visited = frontier.withColumn("improved", lit(False))
    table = IterationTable()
    for iteration in count(1):
        one_hop = select_nearest(propagate(frontier))
        distances = select_nearest(visited.union(one_hop).union(propagate(one_hop)))
        frontier, improved_count = materialize_counted(distances.filter("improved"))
        if not improved_count:
            return select_nearest(visited).drop("improved")
        visited = visited.union(frontier.withColumn("improved", lit(False)))
        if iteration % _PASSES_PER_MERGE == 0:
            visited = table.replace(select_nearest(visited))


def diffuse(arcs: DataFrame, seeds: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return each ``node`` with its ``value`` after ``steps`` iterations of neighbour averaging.

    Each node starts at its base value: 1 if it is in ``seeds`` (which must be distinct), else 0.
    Each step sets its value to ``damping * neighbour_mean + (1 - damping) * base``.
    """
    arcs_with_base = join_node_attributes(
        arcs, "dst", seeds.withColumn("base", lit(1.0)), base="base"
    )
    arcs = materialize(arcs_with_base.fillna({"base": 0.0}))
    node = col("dst").alias("node")
    values = arcs.groupBy(node).agg(F.max("base").alias("value"))
    table = IterationTable()
    for step in range(steps):
        if step % _STEPS_PER_PASS == 0:
            values = table.replace(values)
        next_value = (1 - damping) * F.max("base") + damping * avg("value")
        messages = join_node_attributes(arcs, "src", values, "inner", value="value")
        values = messages.groupBy(node).agg(next_value.alias("value"))
    return values
