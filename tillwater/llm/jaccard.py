"""An exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Two sets can only reach the similarity threshold if their prefixes overlap, under any global token
ordering. Candidate pairs therefore come from an inverted index of the prefixes under one ordering,
are filtered by the other orderings, and are only then verified in full (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013).

No step materializes document pairs, whose number is quadratic in the size of a duplicate group:

1. Documents with identical shingle sets are deduplicated to one set.
2. Sets that share a prefix token with any other set are bucketed into *cells* of bounded size, with
   near-duplicates colocated. A large group spans many cells.
3. The index yields candidate cell pairs, or *tiles*. One task compares each tile using matrix
   products, and emits only each set's link count and a spanning forest of the links.

Counting links requires every tile of a group. Finding connected components does not: each cell of a
large group is first compared with just one other. Large components found this way are recorded in
the ``clan`` column, and cells within the same large component are never paired.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwater.llm import shingles
from tillwater.llm.rows import (
    KEY_COLUMNS,
    broadcast_if_small,
    with_row_keys,
    materialize_and_clean_shuffle,
)
from tillwater.llm.shingles import (
    NUM_COUNTERS,
    MARGIN_PERCENT,
    MARGIN_TOKENS,
    Similarity,
    shingle_sets,
)
from tillwater.llm.words import counts_to_offsets, slice_batches
from tillwater.operators.graphs import connected_components
from tillwater.operators.joins import lookup

# Approximate maximum number of sets and tokens per cell; whichever is reached first applies.
CELL_SETS = 512
CELL_TOKENS = 1 << 18

_SIZE_CLASS_RATIO = 1.25
_COUNTER_STRIPES = 64
_TILES_PER_BATCH = 256
_NO_COMPONENT = -1

# Takes the cell assignments and the tiles to compare, and returns the links found in those tiles.
_CompareFn = Callable[[DataFrame, DataFrame], DataFrame]


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the minimum id in the row's connected component, including its own, and
    ``n_links`` counts the other rows it is directly linked to. Text is split into words on ASCII
    whitespace, and only A to Z are lowercased. Shingles are compared by hash; the collision
    probability for a pair of 20,000-word texts is about 1 in 10^9.

    A text that is null or has no words has no links. Rows that share an id are separate documents.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    return _assign_components(with_row_keys(docs), similarity, count_links=True).select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component: the one with the lowest id, with all its columns.

    Rows without words have no links, so they are all kept.
    """
    rows = with_row_keys(docs)
    is_leader = struct(*KEY_COLUMNS, "doc_id") == col("leader")
    linked_keys = (
        _assign_components(rows, similarity, count_links=False)
        .where(col("n_links") > 0)
        .groupBy(*KEY_COLUMNS)
        .agg(bool_or(is_leader).alias("leads"), count("*").alias("repeats"))
    )
    duplicate_keys = broadcast_if_small(
        linked_keys.where(~col("leads") | (col("repeats") > 1))
    )
    deduplicated = rows.join(duplicate_keys, KEY_COLUMNS, "left_anti").select("row")
    if not (duplicated_leaders := duplicate_keys.where("leads")).isEmpty():
        unique_leaders = rows.join(
            duplicated_leaders, KEY_COLUMNS, "left_semi"
        ).dropDuplicates(KEY_COLUMNS)
        deduplicated = deduplicated.union(unique_leaders.select("row"))
    return deduplicated.select("row.*")


def _assign_components(
    rows: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``n_links`` and component representative (``leader``).

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    frequency_levels = rows.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(rows, similarity)
    )
    signatures = materialize_and_clean_shuffle(
        _compute_signatures(rows, frequency_levels, similarity)
    )
    row_key = struct(*KEY_COLUMNS, "doc_id")
    by_set = signatures.where(col("n_shingles") > 0).groupBy("digest", "n_shingles")
    set_id = F.min("row_id").alias("set_id")
    copies = count("*").alias("copies")
    distinct_sets = materialize_and_clean_shuffle(
        by_set.agg(set_id, copies, F.min(row_key).alias("first"))
    )

    def compare_tiles(cells: DataFrame, tiles: DataFrame) -> DataFrame:
        required_cells = tiles.select(
            explode(array("left", "right")).alias("cell")
        ).distinct()
        required_sets = distinct_sets.join(
            lookup(cells, required_cells, "cell", "left_semi"), "set_id"
        )
        return _compare(
            tiles,
            _collect_cell_sets(rows, required_sets, similarity),
            frequency_levels,
            similarity,
        )

    postings = _shared_postings(by_set.agg(set_id, first("prefix").alias("prefix")))
    find_links = _find_all_links if count_links else _find_spanning_links
    links = find_links(
        postings, _assign_cells(_assign_anchors(postings)), compare_tiles, similarity
    )

    components = connected_components(links.select("set_id", "root"))
    linked_sets = materialize_and_clean_shuffle(
        distinct_sets.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .select(
            "digest",
            "first",
            coalesce("component", "set_id").alias("component"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    leaders = linked_sets.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup(
        signatures, lookup(linked_sets, leaders, "component"), "digest", "left"
    ).select(
        "doc_id",
        *KEY_COLUMNS,
        "n_shingles",
        zeroifnull("n_links").alias("n_links"),
        coalesce("leader", row_key).alias("leader"),
    )


def _estimate_shingle_frequencies(
    rows: DataFrame, similarity: Similarity
) -> np.ndarray:
    """Estimate shingle frequency levels using a fixed number of hashed counters.

    The estimates only affect how well the filters prune. The result is exact under any ordering.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in slice_batches(batches):
            tokens = np.concatenate(
                list(shingle_sets(batch["text"], similarity.shingle_words))
            )
            np.add.at(counts, shingles.counter_index(tokens), 1)
        yield serialize_stripes(counts)

    def serialize_stripes(counts: np.ndarray) -> pa.RecordBatch:
        stripes = counts.reshape(_COUNTER_STRIPES, -1)
        nonzero_stripes = np.flatnonzero(stripes.any(1))
        serialized = pa.array(
            [stripes[stripe].tobytes() for stripe in nonzero_stripes], pa.binary()
        )
        return pa.record_batch({"stripe": nonzero_stripes, "counts": serialized})

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        stripes = np.zeros(NUM_COUNTERS, np.int64).reshape(_COUNTER_STRIPES, -1)
        for batch in batches:
            for row in batch.to_pylist():
                stripes[row["stripe"]] += np.frombuffer(row["counts"], np.int64)
        return stripes.ravel()

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_stripes(sum_counts(batches))

    schema = "stripe long, counts binary"
    partial_counts = rows.select("text").mapInArrow(count_shingles, schema)
    total_counts = partial_counts.groupBy("stripe").applyInArrow(merge_stripes, schema)
    return shingles.frequency_levels(sum_counts(total_counts.toArrow().to_batches()))


def _compute_signatures(
    rows: DataFrame, crowding: Broadcast, similarity: Similarity
) -> DataFrame:
    """Compute each row's ``n_shingles``, set ``digest``, first-ordering ``prefix`` and ``row_id``.

    ``crowding`` holds the broadcast shingle frequency levels.
    """

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = list(shingle_sets(batch["text"], similarity.shingle_words))
            prefixes = [
                similarity.prefix(shingle_set, 0, crowding.value)
                for shingle_set in sets
            ]
            offsets = counts_to_offsets([len(prefix) for prefix in prefixes])
            tokens = np.concatenate(prefixes).view(np.int64)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", *KEY_COLUMNS)},
                    "n_shingles": [len(shingle_set) for shingle_set in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets
                    ],
                    "prefix": pa.ListArray.from_arrays(offsets, tokens),
                }
            )

    schema = (
        "doc_id long, id_key long, text_key long, n_shingles long, digest binary, "
        "prefix array<long>"
    )
    signatures = rows.select("doc_id", *KEY_COLUMNS, "text").mapInArrow(
        compute_batch_signatures, schema
    )
    return signatures.withColumn("row_id", monotonically_increasing_id())


def _shared_postings(prefixes: DataFrame) -> DataFrame:
    """Return postings for each prefix ``token`` shared by multiple sets, counted in ``holders``."""
    postings = prefixes.select("set_id", "n_shingles", explode("prefix").alias("token"))
    # Counting the ids lets both sides of the join reuse the same shuffle of the prefixes.
    token_counts = postings.groupBy("token").agg(count("set_id").alias("holders"))
    return materialize_and_clean_shuffle(
        lookup(postings, token_counts.where(col("holders") > 1), "token")
    )


def _assign_anchors(postings: DataFrame) -> DataFrame:
    """Assign each set a blocking key (``anchor``) and a ``weight`` relative to a cell's capacity.

    The key is a hash of the set's most frequent prefix token and its size class.
    """
    size = first("n_shingles")
    weight = greatest(size / CELL_TOKENS, lit(1 / CELL_SETS)).alias("weight")
    size_class = floor(log(_SIZE_CLASS_RATIO, size))
    anchor = xxhash64(F.max(struct("holders", "token")), size_class).alias("anchor")
    return materialize_and_clean_shuffle(postings.groupBy("set_id").agg(anchor, weight))


def _assign_cells(anchored_sets: DataFrame) -> DataFrame:
    """Add a ``cell`` column by hashing each anchor's sets into as many cells as their weight needs."""
    splits = anchored_sets.groupBy("anchor").agg(ceil(F.sum("weight")).alias("splits"))
    cell = _cell_id(pmod(xxhash64("set_id"), col("splits")))
    return materialize_and_clean_shuffle(
        lookup(anchored_sets, splits, "anchor").withColumn("cell", cell).drop("splits")
    )


def _cell_id(split_index: Column) -> Column:
    return xxhash64("anchor", split_index.cast("long"))


def _find_all_links(
    postings: DataFrame, cells: DataFrame, compare: _CompareFn, similarity: Similarity
) -> DataFrame:
    """Compare all candidate cell pairs, finding every link exactly once."""
    index = _build_inverted_index(postings, cells)
    token_matches = lookup(index, index.withColumnRenamed("left", "right"), "token")
    return compare(cells, _candidate_cell_pairs(token_matches, similarity))


def _find_spanning_links(
    postings: DataFrame, cells: DataFrame, compare: _CompareFn, similarity: Similarity
) -> DataFrame:
    """Like ``_find_all_links``, but skip redundant links within a known large component."""
    with_first_cell = cells.select(
        col("cell").alias("left"), _cell_id(lit(0)).alias("right")
    )
    initial_tiles = with_first_cell.where(col("left") != col("right")).distinct()
    if initial_tiles.isEmpty():
        return _find_all_links(postings, cells, compare, similarity)
    initial_links = compare(cells, initial_tiles)
    cells = _assign_cells(_with_large_components(cells, initial_links))
    index = _build_inverted_index(postings, cells, "clan")
    right_index = index.withColumnsRenamed({"left": "right", "clan": "other_clan"})
    cross_component = lookup(
        index, right_index.select("token", "other_clan").distinct(), "token"
    ).where((col("clan") != col("other_clan")) | (col("clan") == _NO_COMPONENT))
    token_matches = lookup(cross_component, right_index, ["token", "other_clan"])
    return initial_links.union(
        compare(cells, _candidate_cell_pairs(token_matches, similarity))
    )


def _with_large_components(anchored_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Label each known component larger than one cell in ``clan``, and give it separate anchors."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    with_components = anchored_sets.join(components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    sizes = with_components.groupBy("component").agg(
        (F.sum("weight") > 1).alias("is_large")
    )
    large_component = when(col("is_large"), col("component")).otherwise(_NO_COMPONENT)
    return materialize_and_clean_shuffle(
        lookup(with_components, sizes, "component").select(
            "set_id",
            "weight",
            xxhash64("anchor", large_component).alias("anchor"),
            large_component.alias("clan"),
        )
    )


def _build_inverted_index(
    postings: DataFrame, cells: DataFrame, *extra_columns: str
) -> DataFrame:
    """Map each prefix ``token`` to its cells, with the count and size range of the matching sets."""
    return materialize_and_clean_shuffle(
        postings.join(cells, "set_id")
        .groupBy("token", "cell", *extra_columns)
        .agg(
            count("*").alias("sets"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
        )
        .select(
            "token",
            *extra_columns,
            struct("cell", "sets", "smallest", "largest").alias("left"),
        )
    )


def _candidate_cell_pairs(
    token_matches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the cell pairs (``left``, ``right``) with enough prefix overlap to contain a link.

    The prefix overlap of two cells is an upper bound on that of any pair of their sets. The
    required overlap uses whichever end of each cell's size range gives the lowest threshold.
    """
    left = col("left")
    right = col("right")
    percent = similarity.percent
    larger_min_size = greatest(left.smallest, right.smallest)
    margin_overlap = (
        least(
            percent * larger_min_size,
            MARGIN_PERCENT * larger_min_size + 100 * MARGIN_TOKENS,
        )
        / 100
    )
    suffix_size = floor(
        greatest(left.largest, right.largest) * (percent - MARGIN_PERCENT) / 100
    )
    min_total_overlap = percent * (left.smallest + right.smallest) / (100 + percent)
    min_prefix_overlap = greatest(
        margin_overlap,
        min_total_overlap - greatest(suffix_size - MARGIN_TOKENS, lit(0)),
    )
    return materialize_and_clean_shuffle(
        token_matches.where(
            (left.cell < right.cell) | ((left.cell == right.cell) & (left.sets > 1))
        )
        .where(100 * least(left.largest, right.largest) >= percent * larger_min_size)
        .groupBy(left.cell.alias("left"), right.cell.alias("right"))
        .agg((count("*") >= F.min(min_prefix_overlap)).alias("may_link"))
        .where("may_link")
        .drop("may_link")
    )


def _collect_cell_sets(
    rows: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one row per ``cell`` with its ``sets``, recomputing their tokens from the texts."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = map(
                np.ndarray.tobytes,
                shingle_sets(batch["text"], similarity.shingle_words),
            )
            yield batch.drop_columns("text").append_column("tokens", pa.array(tokens))

    return materialize_and_clean_shuffle(
        rows.join(
            broadcast_if_small(sets.select("first.*", "cell", "set_id", "copies")),
            KEY_COLUMNS,
        )
        .select("cell", "set_id", "copies", "text")
        .mapInArrow(tokenize, "cell long, set_id long, copies long, tokens binary")
        .groupBy("cell")
        .agg(collect_set(struct("set_id", "copies", "tokens")).alias("sets"))
    )


def _compare(
    tiles: DataFrame, contents: DataFrame, crowding: Broadcast, similarity: Similarity
) -> DataFrame:
    """Compare the sets in each tile, returning one row per tile and linked set.

    ``links`` counts the rows linked to the set, and ``root`` is the minimum set id it reaches
    within the tile. ``crowding`` holds the broadcast shingle frequency levels.
    """

    def unpack_cell(
        cell: pa.ListScalar,
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        ids, copies, serialized = cell.values.flatten()
        sets = [np.frombuffer(tokens, np.uint64) for tokens in serialized.to_pylist()]
        return ids.to_numpy(), copies.to_numpy(), sets

    def compare_tile(left: pa.ListScalar, right: pa.ListScalar) -> np.ndarray:
        left_ids, left_copies, left_sets = unpacked_left = unpack_cell(left)
        right_ids, right_copies, right_sets = (
            unpack_cell(right) if right.is_valid else unpacked_left
        )
        adjacency = shingles.links(left_sets, right_sets, crowding.value, similarity)
        ids = np.concatenate((left_ids, right_ids))
        roots = np.concatenate(
            shingles.min_reachable_ids(adjacency, left_ids, right_ids)
        )
        link_counts = np.concatenate(
            (adjacency @ right_copies, left_copies @ adjacency)
        )
        return np.stack(
            [column[link_counts > 0] for column in (ids, roots, link_counts)]
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TILES_PER_BATCH):
                results = list(
                    map(compare_tile, *batch.slice(start, _TILES_PER_BATCH).columns)
                )
                yield pa.record_batch(
                    dict(zip(("set_id", "root", "links"), np.hstack(results)))
                )

    with_left = lookup(tiles, contents.toDF("left", "left_sets"), "left")
    with_both = lookup(with_left, contents.toDF("right", "right_sets"), "right")
    other_sets = when(col("left") != col("right"), col("right_sets")).alias(
        "right_sets"
    )
    tile_sets = with_both.select("left_sets", other_sets)
    return materialize_and_clean_shuffle(
        tile_sets.mapInArrow(compare_batches, "set_id long, root long, links long")
    )
