"""Detect benchmark contamination in a corpus using spaced seeds, allowing word substitutions.

A seed is a hash of the words at a mask's 1 positions; its 0 positions are wildcards. The masks are
chosen so that every overlap within the tolerance contains a benchmark seed.

The search scans the corpus once and does not shuffle it. A Bloom filter of the benchmark's seeds
selects candidate regions around likely hits. Their seeds are joined with the benchmark's, and each
hit is then verified by comparing the surrounding words. Case and punctuation are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    bit_or,
    col,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwater.llm.rows import (
    KEY_COLUMNS,
    broadcast_if_small,
    with_row_keys,
    let,
    places,
)
from tillwater.llm.words import Words, normalize_words, slice_batches, window_hashes
from tillwater.operators.joins import lookup
from tillwater.scratch import materialize

# Cap the Bloom filter at 2^23 64-bit blocks. Overfilling it only raises the false positive rate.
MAX_BLOCK_BITS = 23
_BIT_SHIFTS = (0, 6, 12, 18, 24)

_REGIONS_SCHEMA = "array<struct<digest:binary,start:long,words:array<long>,seeds:array<long>,places:array<int>>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    A shorter benchmark item must match exactly and in full, and have at least ``min_words`` words.
    Anything shorter is not evidence of contamination.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 7
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self):
        def has_seed_hit(length: int, substituted: tuple[int, ...]) -> bool:
            return any(
                all(start + offset not in substituted for offset in offsets)
                for offsets in self.steps
                for start in range(length - offsets[-1])
            )

        patterns = combinations(range(self.window), self.substitutions)
        if not (
            has_seed_hit(self.min_words, ())
            and all(has_seed_hit(self.window, pattern) for pattern in patterns)
        ):
            raise ValueError(f"the masks of {self} would miss some overlaps")

    @property
    def steps(self) -> list[list[int]]:
        """The offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find every alignment where a document overlaps a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the match's zero-based ``first_word`` and ``last_word``
    positions in the document, and the number of ``matched_words``.
    """
    _, overlaps = _search_overlaps(with_row_keys(docs), benchmark, tolerance)
    return overlaps.drop(*KEY_COLUMNS)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_overlaps`` and maximum ``matched_words``.

    Texts are searched in full. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Null and duplicate ids are passed through, duplicate benchmark rows count once, and
    other columns are ignored.
    """
    scanned, overlaps = _search_overlaps(with_row_keys(docs), benchmark, tolerance)
    overlap_stats = overlaps.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("n_overlaps"), F.max("matched_words").alias("matched_words")
    )
    return lookup(scanned, overlap_stats, KEY_COLUMNS, "left").select(
        "doc_id",
        col("n_overlaps").isNotNull().alias("contaminated"),
        *(zeroifnull(name).alias(name) for name in ("n_overlaps", "matched_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all input columns."""
    keyed_docs = with_row_keys(docs)
    _, overlaps = _search_overlaps(keyed_docs, benchmark, tolerance)
    return keyed_docs.join(
        broadcast_if_small(overlaps.select(*KEY_COLUMNS).distinct()),
        KEY_COLUMNS,
        "left_anti",
    ).select("row.*")


def _search_overlaps(
    keyed_docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the id and key of every row, and the overlaps found for each key."""
    keyed_benchmark = with_row_keys(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    )
    items = _explode_regions(_scan_candidate_regions(keyed_benchmark, tolerance, None))
    scanned = _scan_candidate_regions(
        keyed_docs,
        tolerance,
        _build_bloom_filter(items.select(explode("seeds").alias("seed"))),
    )
    regions = _explode_regions(scanned)

    # Deduplicate so that identical regions, such as those in copied documents, are compared once.
    matches = _verify_alignments(
        _deduplicate_regions(regions), _deduplicate_regions(items), tolerance
    )
    item_ids = items.select(col("doc_id").alias("item_id"), col("digest").alias("item"))
    item_matches = lookup(matches, item_ids.distinct(), "item")
    region_offsets = regions.select(
        "doc_id", *KEY_COLUMNS, "digest", "start"
    ).distinct()
    overlaps = lookup(region_offsets, item_matches, "digest").select(
        "doc_id",
        *KEY_COLUMNS,
        "item_id",
        (col("start") + col("first_match")).alias("first_word"),
        (col("start") + col("last_match")).alias("last_word"),
        "matched_words",
    )
    return scanned.select("doc_id", *KEY_COLUMNS), overlaps


def _scan_candidate_regions(
    keyed_docs: DataFrame, tolerance: OverlapConfig, bloom: np.ndarray | None
) -> DataFrame:
    """Extract each row's candidate ``regions``: the words around seeds that pass the Bloom filter.

    Without a filter, all seeds pass and the whole text forms a single region.
    """
    bloom_broadcast = keyed_docs.sparkSession.sparkContext.broadcast(bloom)
    regions_type = to_arrow_type(DataType.fromDDL(_REGIONS_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            regions = pa.array(
                _extract_regions(batch["text"], tolerance, bloom_broadcast.value),
                regions_type,
            )
            yield batch.drop_columns("text").append_column("regions", regions)

    schema = f"doc_id long, id_key long, text_key long, regions {_REGIONS_SCHEMA}"
    return materialize(
        keyed_docs.select("doc_id", *KEY_COLUMNS, "text").mapInArrow(
            scan_batches, schema
        )
    )


def _extract_regions(
    texts: pa.Array, tolerance: OverlapConfig, bloom: np.ndarray | None
) -> list[list]:
    words = Words.split(texts)
    words = words.respelled(normalize_words(words.vocabulary))
    word_hashes = words.hashes()
    starts, seeds = [], []
    for mask_offsets in tolerance.steps:
        seed_hashes = window_hashes(word_hashes, mask_offsets)
        candidates = (
            np.arange(len(seed_hashes))
            if bloom is None
            else _probe_bloom_filter(seed_hashes, bloom)
        )
        starts.append(
            candidates[
                words.owners[candidates] == words.owners[candidates + mask_offsets[-1]]
            ]
        )
        seeds.append(seed_hashes[starts[-1]])
    order = np.argsort(np.concatenate(starts), kind="stable")
    starts = np.concatenate(starts)[order]
    seeds = np.concatenate(seeds)[order].view(np.int64)

    doc_indices = words.owners[starts]
    padding = tolerance.window
    is_region_start = (np.diff(doc_indices, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > 2 * padding
    )
    regions = [[] for _ in range(len(words))]
    for first, stop in pairwise([*np.flatnonzero(is_region_start), len(starts)]):
        doc_index = doc_indices[first]
        region_start = max(starts[first] - padding, words.offsets[doc_index])
        region_end = min(starts[stop - 1] + padding, words.offsets[doc_index + 1])
        regions[doc_index].append(
            {
                "digest": xxhash.xxh3_128_digest(word_hashes[region_start:region_end]),
                "start": region_start - words.offsets[doc_index],
                "words": word_hashes[region_start:region_end].view(np.int64),
                "seeds": seeds[first:stop],
                "places": (starts[first:stop] - region_start).astype(np.int32),
            }
        )
    return regions


def _explode_regions(scanned: DataFrame) -> DataFrame:
    return scanned.select("doc_id", *KEY_COLUMNS, inline("regions"))


def _deduplicate_regions(regions: DataFrame) -> DataFrame:
    contents = regions.select("digest", "words", "seeds", "places")
    return materialize(contents.dropDuplicates(["digest"]))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the seeds.

    A seed's high bits select a 64-bit block, and its low bits select five bits to set in it.
    """
    block_bits = min(seeds.count().bit_length() + 1, MAX_BLOCK_BITS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    populated_blocks = (
        seeds.groupBy(shiftrightunsigned("seed", 64 - block_bits).alias("block"))
        .agg(bit_or(expr(bitmask_sql)).alias("marks"))
        .toArrow()
    )
    bloom = np.zeros(1 << block_bits, np.int64)
    bloom[populated_blocks["block"].to_numpy()] = populated_blocks["marks"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter may contain."""
    blocks = bloom[(seeds >> (65 - len(bloom).bit_length())).astype(np.int64)]
    all_bits_set = np.ones(len(seeds), np.uint64)
    for shift in _BIT_SHIFTS:
        all_bits_set &= blocks >> (seeds >> shift & 63)
    return np.flatnonzero(all_bits_set)


def _verify_alignments(
    regions: DataFrame, items: DataFrame, tolerance: OverlapConfig
) -> DataFrame:
    """Join regions to benchmark items on their seeds, and verify each alignment word by word."""

    def explode_seeds(df: DataFrame) -> DataFrame:
        return df.select("digest", inline(arrays_zip("seeds", "places")))

    position = col("place")
    shift = col("shift")
    slice_start = col("low")
    alignments = (
        explode_seeds(regions)
        .toDF("digest", "seed", "place")
        .join(explode_seeds(items).toDF("item", "seed", "item_place"), "seed")
        .groupBy("digest", "item", (position - col("item_place")).alias("shift"))
        .agg(F.min(position).alias("first_hit"), F.max(position).alias("last_hit"))
        .withColumn("low", greatest(col("first_hit") - tolerance.window, shift, lit(0)))
    )
    slice_length = col("last_hit") + tolerance.window - slice_start
    with_words = lookup(
        alignments, regions.select("digest", "words"), "digest"
    ).withColumn("words", F.slice("words", slice_start + 1, slice_length))
    item_words = items.select(
        col("digest").alias("item"), col("words").alias("item_words")
    )
    eligible_items = item_words.where(size("item_words") >= tolerance.min_words)
    match_flags = array_compact(
        zip_with(
            "words",
            F.slice("item_words", slice_start - shift + 1, slice_length),
            lambda a, b: a == b,
        )
    )
    matched_positions = let(
        match_flags,
        lambda flags: _matched_positions(flags, size("item_words"), tolerance),
    )
    return (
        lookup(with_words, eligible_items, "item")
        .select(
            "digest", "item", "low", explode(array(matched_positions)).alias("matched")
        )
        .where(size("matched") > 0)
        .select(
            "digest",
            "item",
            (slice_start + array_min("matched")).alias("first_match"),
            (slice_start + array_max("matched")).alias("last_match"),
            size("matched").cast("long").alias("matched_words"),
        )
    )


def _matched_positions(
    match_flags: Column, item_size: Column, tolerance: OverlapConfig
) -> Column:
    """Return the positions of matching words in windows that are within the substitution limit."""
    window = least(item_size, lit(tolerance.window))
    max_substitutions = when(
        item_size >= tolerance.window, tolerance.substitutions
    ).otherwise(0)
    starts = F.filter(
        places(size(match_flags) - window + 1),
        lambda start: size(array_remove(F.slice(match_flags, start + 1, window), True))
        <= max_substitutions,
    )
    covered_positions = flatten(
        transform(starts, lambda start: sequence(start, start + window - 1))
    )
    return F.filter(
        array_distinct(covered_positions), lambda position: match_flags[position]
    )
