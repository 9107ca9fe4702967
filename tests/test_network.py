"""Tests comparing the graph algorithms with pure-Python reference implementations."""

import heapq
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from skymart.network import paths, queries
from skymart.network.components import connected_components
from skymart.network.graphs import Graphs
from skymart.network.page_rank import page_rank
from tests.support import assert_same_rows, make_df, read_table_rows

CHAIN = [50, 3, 41, 2**53 + 1, 17, 8, 33, -4, 29, 12]
GRAPHS = {
    "chain": {link: 1 for link in zip(CHAIN, CHAIN[1:], strict=False)},
    "islands": {(1, 2): 9, (2, 1): 1, (7, 8): 2, (9, 8): 1, (5, 5): 3},
    "ties": {
        (1, 2): 1,
        (2, 3): 1,
        (3, 4): 1,
        (1, 3): 2,
        (1, 4): 9,
        (4, 1): 2**31 - 1,
        (2, 2): 1,
    },
    "loop only": {(6, 6): 1},
}


def ranks(links):
    nodes = {node for link in links for node in link}
    out_weights = Counter()
    for (source, _), weight in links.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_share = sum(scores[node] for node in nodes - out_weights.keys()) / len(
            nodes
        )
        contributions = dict.fromkeys(nodes, dangling_share)
        for (source, target), weight in links.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores.items()


def components(links):
    members = {node: {node} for link in links for node in link}
    for source, target in links:
        merged = members[source] | members[target]
        members.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in members.items()
    ]


def dijkstra(links):
    adjacency = defaultdict(list)
    for (source, target), weight in links.items():
        adjacency[source].append((target, weight))
    for start in list(adjacency):
        queue, visited = [(0, 0, start)], set()
        while queue:
            distance, legs, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                if node != start:
                    yield start, node, distance, legs
                for target, weight in adjacency[node]:
                    heapq.heappush(queue, (distance + weight, legs + 1, target))


@pytest.mark.parametrize(
    ("algorithm", "by_hand"),
    [
        (page_rank, ranks),
        (connected_components, components),
        (paths.shortest_paths, dijkstra),
    ],
)
def test_algorithm_matches_reference_on_edge_cases_without_udfs(
    spark, capsys, algorithm, by_hand
):
    rows = [
        (name, *link, graph[link]) for name, graph in GRAPHS.items() for link in graph
    ]
    links = make_df(spark, "name string, source long, target long, weight int", rows)
    graphs = Graphs.of(links, ["name"])
    expected = [
        (name, *row) for name, graph in GRAPHS.items() for row in by_hand(graph)
    ]
    result = algorithm(graphs)
    assert_same_rows(result.collect(), expected)
    result.explain()
    assert not re.search("Pandas|Python|Arrow", capsys.readouterr().out)


@pytest.fixture
def flown(data_dir):
    """Return each non-cancelled fact row with its (origin, destination) link."""
    facts = (
        row
        for row in read_table_rows(data_dir, "fact_flight")
        if row["cancelled_flag"] == 0
    )
    return [
        (row, (row["origin_airport_key"], row["dest_airport_key"])) for row in facts
    ]


@pytest.fixture(scope="module")
def result_of(spark, folders):
    """Yield a function that returns a query's collected rows for a data directory.

    The queries run concurrently because jobs this small leave most cores idle.
    """

    def run_query(name, folder):
        return getattr(queries, name)(spark, folder).collect()

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        (name, folders[dataset]): pool.submit(run_query, name, folders[dataset])
        for dataset in ("medium", "awkward", "empty")
        for name in (
            "airport_rank",
            "network_components",
            "fewest_legs",
            "shortest_route_distance",
        )
    }
    yield lambda name, folder: futures[name, folder].result()
    pool.shutdown(cancel_futures=True)


def test_airport_rank(result_of, data_dir, flown):
    links_by_year = defaultdict(Counter)
    for fact, link in flown:
        links_by_year[fact["source_year"]][link] += 1
    expected = [
        (year, *row) for year, links in links_by_year.items() for row in ranks(links)
    ]
    assert_same_rows(result_of("airport_rank", data_dir), expected)


def test_network_components(result_of, data_dir, flown):
    dates = read_table_rows(data_dir, "dim_date")
    month_by_date_key = {row["date_key"]: (row["year"], row["month"]) for row in dates}
    networks = defaultdict(set)
    for fact, link in flown:
        if fact["date_key"] in month_by_date_key:
            networks[fact["airline_key"], *month_by_date_key[fact["date_key"]]].add(
                link
            )
    expected = [
        (*key, *row) for key, links in networks.items() for row in components(links)
    ]
    assert_same_rows(result_of("network_components", data_dir), expected)


def test_fewest_legs(result_of, data_dir, flown):
    links_by_airline = defaultdict(dict)
    for fact, link in flown:
        links_by_airline[fact["airline_key"]][link] = 1
    expected = [
        (key, *row[:3])
        for key, links in links_by_airline.items()
        for row in dijkstra(links)
    ]
    assert_same_rows(result_of("fewest_legs", data_dir), expected)


def test_shortest_route_distance(result_of, data_dir, flown):
    links = {}
    for fact, link in flown:
        if (fact["distance"] or 0) > 0:
            links[link] = min(fact["distance"], links.get(link, fact["distance"]))
    assert_same_rows(result_of("shortest_route_distance", data_dir), dijkstra(links))
