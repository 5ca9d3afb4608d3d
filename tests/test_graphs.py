import random
from itertools import pairwise

from tests.support import rows
from tillwater.operators.frames import literal_frame
from tillwater.operators.graphs import ancestors, connected_components


def test_ancestors_handles_deep_chains_cycles_and_missing_parents(spark):
    parents = {node: node - 1 for node in range(1, 40)} | {0: None, 50: 50, 60: 404}
    parents |= {70: 71, 71: 72, 72: 70, 73: 70}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(path)
        ]

    nodes_df = literal_frame(spark, parents.items(), "id bigint, parent bigint")
    assert rows(ancestors(nodes_df, "id", "parent")) == sorted(expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((250, leaf) for leaf in range(200, 300)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(130)),
        (2**40, -5),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )

    assert (
        rows(connected_components(literal_frame(spark, edges, "a bigint, b bigint")))
        == expected
    )
