"""Helpers for DataFrames of arcs (directed edges)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack

from cardrisk.operators.groups import join_summary


def to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into one arc per direction, preserving its other columns."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst"), *attribute_cols
    )


def join_node_attributes(
    df: DataFrame, join_key: str, nodes: DataFrame, how: str = "left", **aliases: str
) -> DataFrame:
    """Join ``nodes``, which has one row per ``node``, to ``df`` on ``join_key``.

    Each ``alias="column"`` in ``aliases`` selects a column of ``nodes`` under that alias.
    """
    attribute_cols = (col(col_name).alias(alias) for alias, col_name in aliases.items())
    return join_summary(
        df, nodes.select(col("node").alias(join_key), *attribute_cols), [join_key], how
    )


def remove_nodes(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop arcs whose source or destination is in ``nodes``."""
    return join_node_attributes(
        join_node_attributes(arcs, "src", nodes, "left_anti"), "dst", nodes, "left_anti"
    )


def compute_degrees(arcs: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and its minimum and maximum neighbour IDs."""
    return arcs.groupBy(col("src").alias("node")).agg(
        count("*").alias("degree"),
        F.min("dst").alias("least"),
        F.max("dst").alias("greatest"),
    )
