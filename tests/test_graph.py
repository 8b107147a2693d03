"""Test graph algorithms against brute force on graphs where a fixed iteration count would fail."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from cardrisk.graph import paths
from cardrisk.graph.arcs import to_bidirectional_arcs
from cardrisk.graph.grouping import detect_communities, connected_components
from cardrisk.graph.networks import alert_communities
from cardrisk.graph.paths import find_nearest_sources, compute_two_core
from cardrisk.plans.catalog import PLANS
from cardrisk.schemas import LONG, STORED_TRANSACTION_SCHEMA, TEXT, build_schema
from tests.compare import assert_same_rows, to_multiset, to_dicts, run_sql
from tests.rows import by_key, make_df, txn


def make_path_edges(
    prefix: str, length: int, *, start: str | None = None, end: str | None = None
) -> list:
    nodes = [start, *(f"{prefix}{n}" for n in range(length)), end]
    return list(pairwise(filter(None, nodes)))


def _build_edges() -> list[tuple[str, str]]:
    rng = random.Random(3)
    sparse_edges = {
        tuple(sorted(f"sparse{n}" for n in rng.sample(range(120), 2)))
        for _ in range(130)
    }
    return [
        *sorted(sparse_edges),
        *make_path_edges("long", 3_000, start="hub"),
        *make_path_edges("loop", 64, end="loop0"),
        *make_path_edges("ear", 37, start="hub", end="hub"),
        *make_path_edges("bridge", 50, start="hub", end="ring0"),
        *make_path_edges("ring", 5, end="ring0"),
        *make_path_edges("spine", 300, start="ring2"),
        *((f"spine{n}", f"leg{n}") for n in range(300)),
        *(("hub", f"spoke{n}") for n in range(500)),
        *make_path_edges("apart", 21),
    ]


EDGES = _build_edges()
NEIGHBOURS = defaultdict(set)
for one, other in EDGES:
    NEIGHBOURS[one].add(other)
    NEIGHBOURS[other].add(one)


def shortest_path_lengths(source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in NEIGHBOURS[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def collect_group_members(df, member_col: str, group_col: str) -> list[set]:
    groups = defaultdict(set)
    for row in to_dicts(df):
        groups[row[group_col]].add(row[member_col])
    return list(groups.values())


@pytest.fixture
def arcs(spark):
    rows = [{"src": src, "dst": dst} for src, dst in EDGES]
    return to_bidirectional_arcs(make_df(spark, rows, build_schema(src=TEXT, dst=TEXT)))


def test_connected_components(arcs):
    components = collect_group_members(connected_components(arcs), "node", "group")
    assert sum(map(len, components)) == len(NEIGHBOURS)
    assert all(
        component == set(shortest_path_lengths(min(component)))
        for component in components
    )


def test_two_core(arcs):
    core, queue = set(NEIGHBOURS), list(NEIGHBOURS)
    for node in queue:
        if node in core and len(NEIGHBOURS[node] & core) < 2:
            core.remove(node)
            queue.extend(NEIGHBOURS[node])
    assert to_multiset(compute_two_core(arcs)) == {
        (a, b): 1 for a in core for b in NEIGHBOURS[a] & core
    }


def test_nearest_sources(spark, arcs):
    sources = ["long2000", "ring1", "ring4", "apart0", "apart20", "loop7", EDGES[0][0]]
    expected = {}
    for source in sources:
        for node, distance in shortest_path_lengths(source).items():
            expected[node] = min(
                expected.get(node, (distance, source)), (distance, source)
            )
    sources_df = make_df(
        spark,
        [{"node": node} for node in [*sources, "unlinked"]],
        build_schema(node=TEXT),
    )
    result_df = find_nearest_sources(arcs, sources_df)
    assert to_multiset(result_df) == {
        (node, *nearest): 1 for node, nearest in expected.items()
    }


def test_nearest_sources_on_ladder_graph_materializes_each_result_once(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = paths.materialize_counted

    def materialize_spy(df):
        materialized_df, row_count = original_materialize(df)
        row_counts.append(row_count)
        return materialized_df, row_count

    monkeypatch.setattr(paths, "materialize_counted", materialize_spy)
    monkeypatch.setattr(paths, "_PASSES_PER_MERGE", 2)
    edges = [
        *make_path_edges("a", 6),
        *make_path_edges("b", 6),
        *((f"a{n}", f"b{n}") for n in range(6)),
    ]
    ladder_df = make_df(
        spark,
        [{"src": a, "dst": b} for a, b in edges],
        build_schema(src=TEXT, dst=TEXT),
    )
    result_df = find_nearest_sources(
        to_bidirectional_arcs(ladder_df),
        make_df(spark, [{"node": "a0"}], build_schema(node=TEXT)),
    )
    expected = [
        (f"{prefix}{n}", n + (prefix == "b"), "a0") for prefix in "ab" for n in range(6)
    ]
    assert to_multiset(result_df) == dict.fromkeys(expected, 1)
    assert row_counts == [4, 4, 3, 0]


def test_community_detection_converges_on_path_with_increasing_weights(spark):
    edges = [
        {"src": n, "dst": n + 1, "weight": round(1000 * 1.01**n)} for n in range(1_999)
    ]
    arcs_df = to_bidirectional_arcs(
        make_df(spark, edges, build_schema(src=LONG, dst=LONG, weight=LONG))
    )
    community_by_node = by_key(detect_communities(arcs_df), "group", "node")
    pair_weights, volumes = Counter(), Counter()
    for edge in edges:
        community_pair = sorted(
            community_by_node[edge[endpoint]] for endpoint in ("src", "dst")
        )
        pair_weights[tuple(community_pair)] += edge["weight"]
        for community in community_pair:
            volumes[community] += edge["weight"]
    total_volume = volumes.total()
    internal_weight = sum(
        2 * weight for (a, b), weight in pair_weights.items() if a == b
    )
    assert (
        internal_weight / total_volume
        - sum((volume / total_volume) ** 2 for volume in volumes.values())
        > 0.8
    )
    for (a, b), weight in pair_weights.items():
        volume_product = volumes[a] * volumes[b]
        assert (
            a == b
            or weight <= volume_product / total_volume
            or weight < 0.05 * volume_product**0.5
        )


def test_planted_campaigns_are_detected_despite_shared_hub_merchant(spark):
    rng, rows = random.Random(5), []

    def add_transaction(card: str, merchant: str) -> None:
        rows.append(txn(str(len(rows)), card_id=card, user_id=card, merchant=merchant))

    campaigns = [{f"{prefix}{n}" for n in range(12)} for prefix in "abcd"]
    for campaign_id, cards in enumerate(campaigns):
        for card in sorted(cards):
            add_transaction(card, "big shop")
            for _ in range(4):
                add_transaction(card, f"front {campaign_id}.{rng.randrange(3)}")
    for i in range(300):
        add_transaction(f"bystander{i}", "big shop")

    stored_df = make_df(spark, rows, STORED_TRANSACTION_SCHEMA)
    result_df = alert_communities(stored_df, stored_df).filter("node_kind = 'card'")
    communities = collect_group_members(result_df, "node_id", "community_id")
    assert all(cards in communities for cards in campaigns)


def test_communities_contain_each_alerted_entity_exactly_once(spark, data_dir):
    result_df = PLANS["alert_communities"](spark, data_dir)
    query = """
        SELECT kind, id, count(*) FROM (
            SELECT unnest(['card', 'user', 'merchant']) AS kind,
                unnest([card_id, user_id, merchant]) AS id
            FROM stored_transactions SEMI JOIN stored_alerts USING (transaction_id))
        WHERE id <> '' GROUP BY ALL"""
    members_df = result_df.select("node_kind", "node_id", "alerted_txns")
    assert_same_rows(members_df, run_sql(data_dir, query))
