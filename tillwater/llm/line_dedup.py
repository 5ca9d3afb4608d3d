"""Deduplicate runs of lines across a corpus, using only Spark expressions.

Texts are split by content-defined chunking, with a rolling hash over each pair of adjacent lines.
A boundary falls between two lines where that hash is a local minimum. This depends only on nearby
lines, so inserting text elsewhere does not shift boundaries. A boundary also falls where the hash
is unique in the corpus. No duplicate chunk can span such a position, and splitting there separates
the first and last lines of a repeated passage from the surrounding text.

A long line may be a whole unwrapped paragraph, so it is also treated as a chunk by itself.

Hashes are compared across the whole corpus; bytes are compared only for candidate duplicates.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillwater.llm.rows import (
    KEY_COLUMNS,
    broadcast_if_small,
    with_row_keys,
    let,
    places,
    materialize_and_clean_shuffle,
)
from tillwater.operators.joins import lookup

# Matches a newline before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?![ \t\r]*+(?:\n|\z))"


def remove_repeated_chunks(
    docs: DataFrame, radius: int = 1, line_words: int = 50
) -> DataFrame:
    """Keep the first occurrence of each chunk of lines and remove all others.

    Returns every row with its new ``text``, ``n_chunks_removed`` and ``n_lines_removed``; input
    columns with these names are replaced. Chunks of a repeated passage average ``2 * radius + 1``
    lines. A single repeated line is kept unless it has more than ``line_words`` words. Blank lines
    are neither counted nor compared, and are kept or removed with the preceding line.

    Occurrences are ordered by ``doc_id`` (nulls last), then line position. Texts without duplicates
    are unchanged, including null and empty ones, and a text with only duplicates becomes empty.
    Rows with the same id and text count as one document and get the same result.
    """
    rows = with_row_keys(docs)
    candidates = _find_candidate_chunks(rows, radius, line_words)
    removals = broadcast_if_small(
        _find_duplicate_chunks(candidates), _estimate_row_bytes("removed")
    )
    removed_chunks = col("removed")
    removed_positions = _covered_line_positions(removed_chunks)
    multiline_chunks = F.filter(
        removed_chunks, lambda chunk: chunk.last_line > chunk.first_line
    )
    standalone_lines = array_except(
        removed_positions, _covered_line_positions(multiline_chunks)
    )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(places(size(lines)), removed_positions)
        return array_join(transform(retained_positions, lambda pos: lines[pos]), "\n")

    updated_columns = {
        "text": when(removed_chunks.isNull(), col("row.text")).otherwise(
            let(_split_lines(), rebuild_text)
        ),
        "n_chunks_removed": zeroifnull(
            array_size(multiline_chunks) + array_size(standalone_lines)
        ),
        "n_lines_removed": zeroifnull(array_size(removed_positions)),
    }
    columns = {name: col("row")[name] for name in docs.columns} | updated_columns
    return rows.join(removals, KEY_COLUMNS, "left").select(
        *(column.alias(name) for name, column in columns.items())
    )


def _find_candidate_chunks(rows: DataFrame, radius: int, line_words: int) -> DataFrame:
    """Return each ``chunk`` whose hashes all occur more than once, along with its ``content``."""
    fingerprints = materialize_and_clean_shuffle(
        rows.select(
            *KEY_COLUMNS,
            inline(
                let(_split_lines(), lambda lines: _line_fingerprints(lines, line_words))
            ),
        )
    )
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().where(col("count") > 1).select("hash")
    )
    pos = col("place")
    is_line_pair = col("is_joint")
    doc_chunks = (
        lookup(fingerprints, duplicate_hashes, "hash", "left_semi")
        .groupBy(*KEY_COLUMNS)
        .agg(
            sort_array(collect_set(when(is_line_pair, struct(pos, "hash")))).alias(
                "joints"
            ),
            collect_set(when(~is_line_pair, _chunk(pos, pos))).alias("long_lines"),
        )
        .select(
            *KEY_COLUMNS,
            concat(_chunk_ranges(col("joints"), radius), "long_lines").alias("chunks"),
        )
    )

    def with_content(lines: Column, chunk: Column) -> Column:
        chunk_lines = F.slice(
            lines, chunk.first_line + 1, chunk.last_line - chunk.first_line + 1
        )
        content = array_join(transform(chunk_lines, _strip_blank_lines), "\n")
        return struct(chunk.alias("chunk"), content.alias("content"))

    contents = let(
        _split_lines(),
        lambda lines: transform("chunks", lambda chunk: with_content(lines, chunk)),
    )
    candidate_docs = rows.join(
        broadcast_if_small(doc_chunks, _estimate_row_bytes("chunks")), KEY_COLUMNS
    )
    return materialize_and_clean_shuffle(
        candidate_docs.select(*KEY_COLUMNS, inline(contents))
    )


def _find_duplicate_chunks(candidates: DataFrame) -> DataFrame:
    """Collect each document's duplicate chunks in ``removed``, matching on bytes, not hashes."""
    occurrence = struct(*KEY_COLUMNS, "chunk")
    first_occurrences = candidates.groupBy("content").agg(
        F.min(occurrence).alias("first")
    )
    return (
        lookup(candidates, first_occurrences, "content")
        .where(occurrence != col("first"))
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set("chunk").alias("removed"))
    )


def _split_lines() -> Column:
    return split("text", _LINE_BREAK)


def _strip_blank_lines(line: Column) -> Column:
    return substring_index(line, "\n", 1)


def _line_fingerprints(lines: Column, line_words: int) -> Column:
    """Return the position (``place``) and ``hash`` of each adjacent line pair and each long line.

    Pairs are flagged by ``is_joint`` and use a cyclic polynomial hash of their two lines. A blank
    first line does not form a pair.
    """
    long_line_pattern = rf"\A(?:\s*+\S++){{{line_words + 1}}}"

    def hash_line(line: Column, pos: Column) -> Column:
        return when((pos > 0) | line.rlike(r"\S"), xxhash64(_strip_blank_lines(line)))

    def combine_hashes(first_hash: Column, second_hash: Column) -> Column:
        rotated = shiftleft(first_hash, 1).bitwiseOR(shiftrightunsigned(first_hash, 63))
        return rotated.bitwiseXOR(second_hash)

    def build_fingerprint(
        pos: Column, hash_value: Column, is_line_pair: bool
    ) -> Column:
        pair_flag = lit(is_line_pair).alias("is_joint")
        return struct(pos.alias("place"), hash_value.alias("hash"), pair_flag)

    def build_fingerprints(hashes: Column) -> Column:
        line_pairs = transform(
            places(size(hashes) - 1),
            lambda pos: build_fingerprint(
                pos, combine_hashes(hashes[pos], hashes[pos + 1]), True
            ),
        )
        long_lines = transform(
            lines,
            lambda line, pos: build_fingerprint(
                pos, when(line.rlike(long_line_pattern), hashes[pos]), False
            ),
        )
        return F.filter(
            concat(line_pairs, long_lines),
            lambda fingerprint: fingerprint.hash.isNotNull(),
        )

    return let(transform(lines, hash_line), build_fingerprints)


def _chunk_ranges(line_pairs: Column, radius: int) -> Column:
    """Return each chunk's ``first_line`` and ``last_line``, given a text's repeated line pairs."""

    def is_within_chunk(pair: Column, index: Column) -> Column:
        neighbours = {
            offset: get(line_pairs, index + offset)
            for offset in range(-radius, radius + 1)
            if offset
        }
        local_min_conditions = [
            (neighbour.place == pair.place + offset) & (pair.hash < neighbour.hash)
            for offset, neighbour in neighbours.items()
        ]
        return ~coalesce(reduce(and_, local_min_conditions), lit(False))

    def find_run_endpoints(positions: Column, step: int) -> Column:
        return F.filter(
            positions,
            lambda pos, index: ~get(positions, index + step).eqNullSafe(pos + step),
        )

    def build_chunk(first_pair_pos: Column, last_pair_pos: Column) -> Column:
        return _chunk(first_pair_pos, last_pair_pos + 1)

    return let(
        F.filter(line_pairs, is_within_chunk).place,
        lambda positions: zip_with(
            find_run_endpoints(positions, -1),
            find_run_endpoints(positions, 1),
            build_chunk,
        ),
    )


def _chunk(first_line: Column, last_line: Column) -> Column:
    return struct(first_line.alias("first_line"), last_line.alias("last_line"))


def _covered_line_positions(chunks: Column) -> Column:
    """Return the distinct line positions in ``chunks``. A long line may belong to two chunks."""
    line_ranges = transform(
        chunks, lambda chunk: sequence(chunk.first_line, chunk.last_line)
    )
    return array_distinct(flatten(line_ranges))


def _estimate_row_bytes(chunks_column: str) -> Column:
    return 64 + 32 * size(chunks_column)
