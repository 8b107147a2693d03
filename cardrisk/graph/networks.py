"""Fraud link analysis across cards that share users or merchants."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    instr,
    lit,
    nullif,
    stack,
    substr,
    substring_index,
    when,
)

from cardrisk.analytics.evidence import with_label
from cardrisk.functions.values import is_finite
from cardrisk.graph.arcs import (
    to_bidirectional_arcs,
    compute_degrees,
    join_node_attributes,
)
from cardrisk.graph.grouping import detect_communities, connected_components
from cardrisk.graph.paths import diffuse, find_nearest_sources, compute_two_core
from cardrisk.operators.groups import join_summary
from cardrisk.workspace import materialize, settled

_ID_COLUMNS = {"card": "card_id", "user": "user_id", "merchant": "merchant"}


def _node_key(kind: str) -> Column:
    """Build a ``kind:id`` node key, prefixed to avoid collisions across kinds. Empty IDs become null."""
    return concat(lit(f"{kind}:"), nullif(_ID_COLUMNS[kind], lit("")))


def _node_kind(node: str) -> Column:
    return substring_index(node, ":", 1)


def _node_id(node: Column | str) -> Column:
    return substr(node, instr(node, ":") + 1)


def _node_columns() -> list[Column]:
    return [_node_kind("node").alias("node_kind"), _node_id("node").alias("node_id")]


def _get_card_nodes(df: DataFrame) -> DataFrame:
    return df.select(_node_key("card").alias("node")).dropna().distinct()


def build_card_user_arcs(transactions: DataFrame) -> DataFrame:
    """Build bidirectional arcs between each card and the users who paid with it."""
    edges = transactions.select(
        _node_key("card").alias("src"), _node_key("user").alias("dst")
    )
    return to_bidirectional_arcs(edges.dropna().distinct())


@settled
def card_rings(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each card in the card-user graph with its ring (connected component) and ring counts."""
    alerted_cards = _get_card_nodes(alerts).withColumn("alerted", lit(True))
    members = connected_components(build_card_user_arcs(transactions))
    members = materialize(
        join_node_attributes(members, "node", alerted_cards, alerted="alerted")
    )
    is_card = _node_kind("node") == "card"
    ring_stats = members.groupBy("group").agg(
        _node_id(F.min(when(is_card, col("node")))).alias("ring_id"),
        count_if(is_card).alias("ring_cards"),
        count_if(~is_card).alias("ring_users"),
        count("alerted").alias("alerted_cards"),
    )
    cards = members.filter(is_card).select(_node_id("node").alias("card_id"), "group")
    return join_summary(cards, ring_stats, ["group"]).drop("group")


@settled
def hops_from_flagged(
    transactions: DataFrame, alerts: DataFrame, min_score: float = 0.9
) -> DataFrame:
    """Count the shared-user hops from each card to the nearest card with a high-scoring alert."""
    flagged_cards = _get_card_nodes(
        alerts.filter(is_finite("score") & (col("score") >= min_score))
    )
    distances = find_nearest_sources(build_card_user_arcs(transactions), flagged_cards)
    return distances.filter(_node_kind("node") == "card").select(
        _node_id("node").alias("card_id"),
        (col("distance") / 2).cast("int").alias("hops"),
        _node_id("source").alias("nearest_source"),
    )


@settled
def risk_spread(
    transactions: DataFrame,
    verdicts: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Propagate a risk score in [0, 1] from cards with confirmed fraud to linked cards and users."""
    fraud_cards = _get_card_nodes(
        with_label(transactions, verdicts, "inner").filter("is_fraud")
    )
    risk_scores = diffuse(
        build_card_user_arcs(transactions), fraud_cards, iterations, damping
    )
    return risk_scores.select(*_node_columns(), col("value").alias("risk"))


@settled
def sharing_core(transactions: DataFrame) -> DataFrame:
    """Return the card-user graph's 2-core: the largest subgraph where every node has degree 2 or more."""
    core_degrees = compute_degrees(compute_two_core(build_card_user_arcs(transactions)))
    return core_degrees.select(*_node_columns(), col("degree").alias("core_links"))


@settled
def alert_communities(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Cluster the cards, users and merchants of alerted transactions into likely fraud campaigns.

    Each alerted transaction links its card, user and merchant once, regardless of its alert count.
    A community is identified by its minimum node key and includes counts of its cards, users,
    merchants and the alerted transactions on its cards.
    """
    alerted_ids = alerts.select("transaction_id").distinct()
    alerted_txns = transactions.join(alerted_ids, "transaction_id", "left_semi")
    entities = materialize(
        alerted_txns.select(*(_node_key(kind).alias(kind) for kind in _ID_COLUMNS))
    )
    endpoint_cols = [name for pair in combinations(_ID_COLUMNS, 2) for name in pair]
    edges = entities.select(stack(lit(3), *endpoint_cols).alias("src", "dst")).dropna()
    communities = detect_communities(
        to_bidirectional_arcs(
            edges.groupBy("src", "dst").agg(count("*").alias("weight"))
        )
    )

    nodes = entities.select(explode(array(*_ID_COLUMNS)).alias("node")).dropna()
    nodes = nodes.groupBy("node").agg(count("*").alias("alerted_txns"))
    members = join_node_attributes(nodes, "node", communities, group="group")
    members = materialize(members.withColumn("group", coalesce("group", "node")))
    kind = _node_kind("node")
    community_stats = members.groupBy("group").agg(
        F.min("node").alias("community_id"),
        *(count_if(kind == name).alias(f"community_{name}s") for name in _ID_COLUMNS),
        F.sum(when(kind == "card", col("alerted_txns")).otherwise(0)).alias(
            "community_txns"
        ),
    )
    member_details = members.select(*_node_columns(), "alerted_txns", "group")
    return join_summary(member_details, community_stats, ["group"]).drop("group")
