import heapq
import itertools
import random

import pytest

from fleetwake.operators.graphs import connected_components, shortest_paths
from fleetwake.operators.similarity import find_similar_sets
from tests.support import collect_sorted_rows


@pytest.fixture(params=[8, 10_000], ids=["many blocks", "one block"])
def blocks(request, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": request.param})


def test_connected_components_handles_long_chains(spark, blocks):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 140)
    chain = nodes[:100]
    star = nodes[100:139]
    self_loop = nodes[139:]
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[0]) for leaf in star[1:] * 2),
        (self_loop[0], self_loop[0]),
    ]
    result_df = connected_components(
        spark.createDataFrame(
            rng.sample(edges, len(edges)), "src int, dst int"
        ).coalesce(1)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component), len(component))
        for component in (chain, star, self_loop)
        for node in component
    )


def test_shortest_paths_match_dijkstra(spark, blocks):
    rng = random.Random(2)
    edges = [
        (rng.randrange(30), rng.randrange(25), float(rng.randrange(1, 50)))
        for _ in range(80)
    ]
    distances, queue = {}, [(0.0, edges[0][0])]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost
            for _, dst, weight in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (cost + weight, dst))
    assert len(distances) > 15

    source_df = spark.createDataFrame([edges[0][:1]], "node int")
    result_df = shortest_paths(
        spark.createDataFrame(edges, "src int, dst int, cost double"), source_df
    )
    assert collect_sorted_rows(result_df) == sorted(distances.items())


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    sets = {key: {0, *rng.sample(range(12), rng.randrange(10))} for key in range(60)}
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    ]
    members_df = spark.createDataFrame(
        [(key, item) for key in sets for item in sets[key]], "key int, item int"
    )
    assert collect_sorted_rows(
        find_similar_sets(members_df, "key", "item", threshold)
    ) == [pair for pair in pairs if pair[2] >= threshold]
