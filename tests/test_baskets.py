"""Test the basket operators against brute-force counts, with and without large baskets."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from tests.support import run_reference_query, rows
from tillwater.marts.queries import product_copurchase_rank
from tillwater.operators.baskets import (
    LARGE_BASKET,
    frequent_itemsets,
    neighbour_counts,
)
from tillwater.operators.frames import literal_frame
from tillwater.session import map_concurrently


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = random.Random(1)
    sizes = [1, 1, 2, 2, 3, 3, 3, 4, 4, 5] * 9 + [9, 12, 20, 20, 22]
    return [sorted(rng.sample(range(24), size)) for size in sizes] + [[2**40], [-1, 30]]


@pytest.fixture
def contents(spark, baskets):
    basket_items = (
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    )
    return literal_frame(spark, basket_items, "basket bigint, item bigint")


def links(baskets) -> dict[int, Counter]:
    weights = defaultdict(Counter)
    for basket in baskets:
        for item, neighbour in permutations(basket, 2):
            weights[item][neighbour] += 1
    return weights


@pytest.mark.parametrize("large_basket", [2, LARGE_BASKET])
def test_frequent_itemsets(baskets, contents, large_basket):
    levels = frequent_itemsets(
        contents, min_support=4, max_size=4, large_basket=large_basket
    )
    for size, itemsets_df in enumerate(levels, 1):
        counts = Counter(
            itemset for basket in baskets for itemset in combinations(basket, size)
        )
        expected = sorted(
            (*itemset, count) for itemset, count in counts.items() if count >= 4
        )
        assert expected and rows(itemsets_df) == expected


@pytest.mark.parametrize("large_basket", [0, 8, LARGE_BASKET])
def test_neighbour_counts(baskets, contents, large_basket):
    expected = sorted(
        (item, len(neighbours)) for item, neighbours in links(baskets).items()
    )
    assert rows(neighbour_counts(contents, large_basket)) == expected


def test_neighbour_counts_with_many_overlapping_large_baskets(spark):
    rng = random.Random(2)
    baskets = [set(rng.sample(range(3000), size)) for size in [300] * 100 + [3] * 500]
    adjacency = defaultdict(set)
    for basket in baskets:
        for item in basket:
            adjacency[item] |= basket
    basket_items = (
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    )
    result_df = neighbour_counts(
        literal_frame(spark, basket_items, "basket bigint, item bigint")
    )
    assert rows(result_df) == sorted(
        (item, len(neighbours) - 1) for item, neighbours in adjacency.items()
    )


def test_large_baskets_avoid_pair_explosion(spark):
    """Enumerating all item pairs in either large basket would produce five billion rows."""
    size = 100_000
    items_df = spark.range(size).toDF("item")
    basket_items_df = items_df.select(
        explode(array(lit(-1), lit(-2), floor(col("item") / 2))).alias("basket"), "item"
    )
    _, pairs_df = frequent_itemsets(basket_items_df, min_support=3, max_size=2)
    assert rows(pairs_df.groupBy("support").count()) == [(3, size // 2)]
    assert rows(neighbour_counts(basket_items_df).groupBy("neighbours").count()) == [
        (size - 1, size)
    ]


def test_copurchase_rank_matches_pagerank_over_explicit_edges(spark, exports):
    def check_export(export_dir: str) -> None:
        products_by_order = defaultdict(list)
        for order_id, product_id in run_reference_query("basket_contents", export_dir):
            products_by_order[order_id].append(product_id)
        graph = links(products_by_order.values())
        scores = {node: 1 / len(graph) for node in graph}
        for _ in range(10):
            scores = {
                node: 0.15 / len(graph)
                + 0.85
                * sum(
                    scores[src] * weight / graph[src].total()
                    for src, weight in neighbours.items()
                )
                for node, neighbours in graph.items()
            }
        assert rows(product_copurchase_rank(spark, export_dir)) == [
            (node, len(graph[node]), pytest.approx(scores[node], rel=1e-10))
            for node in sorted(graph)
        ]

    map_concurrently(spark, check_export, exports)
