"""Exact item co-occurrence statistics for market basket analysis.

The input must contain distinct (``basket``, ``item``) rows. Generating item pairs is quadratic in
basket size, so each operator uses an exact alternative for large baskets. The ``large_basket``
threshold affects performance only, never the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup
from tillwater.operators.ranking import number_rows
from tillwater.operators.versions import top_per_key
from tillwater.scratch import IterationCheckpointer, materialize

LARGE_BASKET = 256

_ROWS_PER_SALT_BUCKET = 256
# Each bitmap block is stored in these columns, one 64-bit word per column.
_BITMAP_WORD_COLUMNS = [f"word_{index}" for index in range(16)]


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    large_basket: int = LARGE_BASKET,
) -> list[DataFrame]:
    """Find itemsets of size 1 to ``max_size`` that occur in at least ``min_support`` baskets.

    Returns one DataFrame per size, with the items in ascending order as ``item_1``, ``item_2``, ...
    and their ``support``. As in Apriori, only frequent itemsets are extended, one item at a time.
    """
    item_cols = ["item_1"]
    occurrences = basket_items.select("basket", col("item").alias("item_1"))
    levels = []
    while True:
        counts = occurrences.groupBy(item_cols).agg(count("*").alias("support"))
        frequent = counts.where(col("support") >= min_support)
        if len(item_cols) == max_size:
            return [*levels, frequent]
        occurrences = materialize(lookup(occurrences, frequent, item_cols))
        levels.append(occurrences.drop("basket").distinct())
        occurrences = _extend_itemsets(
            occurrences.drop("support"), item_cols, min_support, large_basket
        )
        item_cols = occurrences.columns[1:]


def _extend_itemsets(
    occurrences: DataFrame, item_cols: list[str], min_support: int, large_basket: int
) -> DataFrame:
    """Extend frequent k-itemsets to candidate (k+1)-itemsets, one row per candidate and basket.

    Two itemsets that differ only in their last item form a frequent itemset only if they share at
    least ``min_support`` baskets. The smallest of these cannot be among the ``min_support - 1``
    largest baskets of either itemset. Those largest baskets can therefore be skipped during
    candidate generation and checked only against candidates from other baskets.
    """
    *prefix_cols, last_col = item_cols
    next_col = f"item_{len(item_cols) + 1}"
    group_keys = ["basket", *prefix_cols]

    def rename_last_item(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed(last_col, next_col)

    def filter_ordered_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.where(col(last_col) < col(next_col)).select(
            "basket", *item_cols, next_col
        )

    large_groups = (
        occurrences.groupBy(group_keys)
        .agg(count("*").alias("size"))
        .where(col("size") > large_basket)
    )
    if large_groups.isEmpty():
        return filter_ordered_pairs(
            occurrences.join(rename_last_item(occurrences), group_keys)
        )

    largest_first = [desc("size"), asc("basket")]
    ranked = top_per_key(
        lookup(occurrences, large_groups, group_keys),
        item_cols,
        largest_first,
        min_support - 1,
        "rank",
    )
    deferred = materialize(ranked.select("basket", *item_cols))
    join_input = occurrences.join(deferred, ["basket", *item_cols], "left_anti")
    sizes = join_input.groupBy(group_keys).agg(count("*").alias("size"))
    join_input = materialize(lookup(join_input, sizes, group_keys))
    extended = filter_ordered_pairs(
        _salted_join(join_input, last_col, rename_last_item(join_input), group_keys)
    )
    candidates = extended.drop("basket").distinct()
    deferred_matches = (
        union_all(
            [
                lookup(candidates, deferred, [*prefix_cols, last_col]),
                lookup(
                    candidates, rename_last_item(deferred), [*prefix_cols, next_col]
                ),
            ]
        )
        .distinct()
        .transform(lookup, occurrences, [*group_keys, last_col], "left_semi")
        .transform(
            lookup, rename_last_item(occurrences), [*group_keys, next_col], "left_semi"
        )
    )
    return extended.unionByName(deferred_matches)


def neighbour_counts(
    basket_items: DataFrame, large_basket: int = LARGE_BASKET
) -> DataFrame:
    """Count distinct co-occurring items (``neighbours``) for each ``item`` that has any.

    Each large basket is encoded as a bitmap of its items, split into blocks. An item's neighbours
    in large baskets are the union of those baskets' bitmaps, computed once for all items with the
    same large baskets. Only small baskets are self-joined, adding neighbours outside that union.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_basket_sizes = materialize(sizes.where(col("size") > large_basket))
    small_basket_items = lookup(basket_items, large_basket_sizes, "basket", "left_anti")
    pairs = (
        small_basket_items.join(small_basket_items.toDF("basket", "other"), "basket")
        .where(col("item") < col("other"))
        .select("item", "other")
        .distinct()
    )
    bitmap_counts = []
    if not large_basket_sizes.isEmpty():
        item_positions, bitmap_unions = _union_basket_bitmaps(
            lookup(basket_items, large_basket_sizes, "basket")
        )
        cardinality = F.sum(sum(bit_count(word) for word in _BITMAP_WORD_COLUMNS))
        counts_by_signature = bitmap_unions.groupBy("kind").agg(
            (cardinality - 1).alias("neighbours")
        )
        bitmap_counts.append(
            lookup(item_positions, counts_by_signature, "kind").select(
                "item", "neighbours"
            )
        )
        other_positions = item_positions.drop("kind").withColumnRenamed("item", "other")
        pairs = (
            lookup(pairs, item_positions.select("item", "kind"), "item", "left")
            .transform(lookup, other_positions, "other", "left")
            .transform(lookup, bitmap_unions, ["kind", "block"], "left")
            .where(
                zeroifnull(
                    get(array(*_BITMAP_WORD_COLUMNS), "word").bitwiseAND(col("bit"))
                )
                == 0
            )
        )
    endpoints = explode(array("item", "other")).alias("item")
    return (
        union_all([pairs.select(endpoints, lit(1).alias("neighbours")), *bitmap_counts])
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
        .where(col("neighbours") > 0)
    )


def _union_basket_bitmaps(basket_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each item's signature and bit position, and the union of basket bitmaps per signature.

    The signature (``kind``) is a 128-bit hash that identifies items with the same set of baskets.
    """
    hash_halves = (
        bit_xor(xxhash64(lit(half), "basket")).alias(half) for half in ("high", "low")
    )
    signatures = basket_items.groupBy("item").agg(struct(*hash_halves).alias("kind"))
    position = col("place")
    item_positions = materialize(
        number_rows(signatures, ["kind", "item"], "place").select(
            "item",
            "kind",
            floor(position / (64 * len(_BITMAP_WORD_COLUMNS))).alias("block"),
            (floor(position / 64) % len(_BITMAP_WORD_COLUMNS))
            .cast("int")
            .alias("word"),
            expr("shiftleft(1L, int(place % 64))").alias("bit"),
        )
    )
    indexed_items = lookup(basket_items, item_positions, "item")
    masks = (
        when(col("word") == i, col("bit")).otherwise(0)
        for i in range(len(_BITMAP_WORD_COLUMNS))
    )
    bitmaps = indexed_items.groupBy("basket", "size", "block").agg(
        *(bit_or(mask).alias(word) for mask, word in zip(masks, _BITMAP_WORD_COLUMNS))
    )
    basket_signatures = indexed_items.select("basket", "size", "kind").distinct()
    bitmap_unions = (
        _salted_join(basket_signatures, "kind", bitmaps, ["basket"])
        .groupBy("kind", "block")
        .agg(*(bit_or(word).alias(word) for word in _BITMAP_WORD_COLUMNS))
    )
    return item_positions, materialize(bitmap_unions)


def _salted_join(
    left: DataFrame, salt_by: str, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join on ``join_keys``, using salting to spread skewed keys across tasks.

    Both sides need a ``size`` column holding the key's group size. Left rows are hashed into salt
    buckets on ``salt_by``, and right rows are replicated to every bucket. The partition count is
    set explicitly because Spark would otherwise coalesce partitions based on their size in bytes.
    """
    num_buckets = ceil(col("size") / _ROWS_PER_SALT_BUCKET)
    salted_keys = [*join_keys, "strip"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = left.withColumn("strip", pmod(xxhash64(salt_by), num_buckets)).drop(
        "size"
    )
    replicated_right = right.withColumn(
        "strip", explode(sequence(lit(0), num_buckets - 1))
    ).drop("size")
    return salted_left.repartition(num_partitions, *salted_keys).join(
        replicated_right.repartition(num_partitions, *salted_keys), salted_keys
    )


def basket_pagerank(
    basket_items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a PageRank ``score`` per connected ``item``, weighting edges by shared basket count.

    Edges are never materialized. Contributions are summed per basket, and each item receives its
    baskets' totals minus its own contributions, so the cost is linear in basket size.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    checkpointer = IterationCheckpointer()
    nodes = checkpointer.store(
        lookup(basket_items, sizes, "basket")
        .groupBy("item")
        .agg(count("*").alias("baskets"), F.sum(col("size") - 1).alias("weight"))
        .where(col("weight") > 0)
    )
    uniform_score = 1 / max(nodes.count(), 1)
    contribution = col("score") / col("weight")
    self_loop_correction = -contribution * col("baskets")
    update_exprs = [
        F.max("baskets").alias("baskets"),
        F.max("weight").alias("weight"),
        ((1 - damping) * uniform_score + damping * F.sum("received")).alias("score"),
    ]
    nodes = nodes.withColumn("score", lit(uniform_score))
    for _ in range(iterations):
        item_contributions = lookup(
            basket_items, nodes.select("item", contribution.alias("payment")), "item"
        )
        basket_totals = item_contributions.groupBy("basket").agg(
            F.sum("payment").alias("received")
        )
        messages = [
            lookup(basket_items, basket_totals, "basket"),
            nodes.withColumn("received", self_loop_correction),
        ]
        nodes = checkpointer.store(
            union_all(messages, fill_missing=True).groupBy("item").agg(*update_exprs)
        )
    return nodes.select("item", "score")
