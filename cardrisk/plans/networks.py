"""Graph-based fraud analysis over shared cards, users and merchants."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.graph import networks
from cardrisk.plans import sql
from cardrisk.sources.tables import read_table, read_tables

_LINKS = """links AS (
    SELECT DISTINCT card_id, user_id FROM stored_transactions
    WHERE card_id <> '' AND user_id <> '')"""

_NEIGHBOURS = """neighbours AS (
    SELECT DISTINCT a.card_id, b.card_id AS next_card FROM links a JOIN links b USING (user_id))"""


def card_user_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each card to its ring, a connected component of the card-user graph."""
    stored, alerts = read_tables(
        spark, data_dir, "stored_transactions", "stored_alerts"
    )
    return networks.card_rings(stored, alerts)


CARD_USER_RINGS_SQL = f"""
    WITH RECURSIVE {_LINKS}, {_NEIGHBOURS},
    reach(card_id, origin) AS (
        SELECT card_id, card_id FROM links
        UNION SELECT next_card, origin FROM reach JOIN neighbours USING (card_id)),
    members AS (SELECT card_id, min(origin) AS ring_id FROM reach GROUP BY card_id)
    SELECT card_id, ring_id, ring_cards, ring_users, alerted_cards
    FROM members JOIN (
        SELECT ring_id, count(DISTINCT card_id) AS ring_cards,
            count(DISTINCT user_id) AS ring_users,
            count(DISTINCT card_id) FILTER (card_id IN (SELECT card_id FROM stored_alerts))
                AS alerted_cards
        FROM members JOIN links USING (card_id) GROUP BY ring_id) USING (ring_id)"""


def hops_from_flagged_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops via shared users from each card to the nearest with a high-scoring alert."""
    stored, alerts = read_tables(
        spark, data_dir, "stored_transactions", "stored_alerts"
    )
    return networks.hops_from_flagged(stored, alerts)


HOPS_FROM_FLAGGED_CARDS_SQL = f"""
    WITH RECURSIVE {_LINKS}, {_NEIGHBOURS},
    reach(card_id, hops, nearest_source) USING KEY (card_id) AS (
        SELECT DISTINCT card_id, 0, card_id FROM links WHERE card_id IN (
            SELECT card_id FROM stored_alerts WHERE isfinite(score) AND score >= 0.9)
        UNION ALL
        SELECT next_card, min(hops) + 1, min(nearest_source)
        FROM reach JOIN neighbours USING (card_id)
        WHERE next_card NOT IN (SELECT card_id FROM recurring.reach) GROUP BY next_card)
    SELECT * FROM reach"""


def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card and user by propagating risk from cards with confirmed fraud."""
    stored, labels = read_tables(spark, data_dir, "stored_transactions", "fraud_labels")
    return networks.risk_spread(stored, labels)


FRAUD_RISK_SPREAD_SQL = f"""
    WITH RECURSIVE {_LINKS},
    arcs(node_kind, node_id, base, from_kind, from_id) AS (
        SELECT 'card', card_id,
            if(card_id IN (SELECT card_id FROM {sql.LABELLED} WHERE is_fraud), 1e0, 0e0),
            'user', user_id
        FROM links
        UNION ALL SELECT 'user', user_id, 0, 'card', card_id FROM links),
    spread(step, from_kind, from_id, risk) AS (
        SELECT DISTINCT 0, node_kind, node_id, base FROM arcs
        UNION ALL
        SELECT step + 1, node_kind, node_id, 0.15 * base + 0.85 * avg(risk)
        FROM spread JOIN arcs USING (from_kind, from_id) WHERE step < 20
        GROUP BY step, node_kind, node_id, base)
    SELECT from_kind AS node_kind, from_id AS node_id, risk FROM spread WHERE step = 20"""


def dense_sharing_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2-core of the card-user graph, where multiple users share multiple cards."""
    return networks.sharing_core(read_table(spark, data_dir, "stored_transactions"))


DENSE_SHARING_CORE_SQL = f"""
    WITH RECURSIVE {_LINKS},
    pruned(card_id, user_id, settled) AS (
        SELECT *, false FROM links
        UNION ALL
        SELECT card_id, user_id, bool_and(holds) OVER () FROM (
            SELECT *, count(*) OVER (PARTITION BY card_id) > 1
                AND count(*) OVER (PARTITION BY user_id) > 1 AS holds
            FROM pruned WHERE NOT settled)
        QUALIFY holds)
    SELECT 'card' AS node_kind, card_id AS node_id, count(*) AS core_links
    FROM pruned WHERE settled GROUP BY card_id
    UNION ALL SELECT 'user', user_id, count(*) FROM pruned WHERE settled GROUP BY user_id"""


def alert_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of alerted cards, users and merchants, each a likely fraud campaign."""
    stored, alerts = read_tables(
        spark, data_dir, "stored_transactions", "stored_alerts"
    )
    return networks.alert_communities(stored, alerts)
