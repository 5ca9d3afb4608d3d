"""Convert conversations to and from training text with a loss mask, using only Spark expressions.

Consecutive turns by the same role become one line of this form::

    <turn>user<text>first text<part/>second text</turn>

Markers inside a role or text are escaped with a backslash after the ``<``, in addition to any
already there. Nothing else changes, so text cannot inject a turn and escaping is reversible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tillwater.llm.rows import broadcast_if_small, let
from tillwater.operators.ranking import number_rows
from tillwater.scratch import materialize

OPEN = "<turn>"
TEXT = "<text>"
PART = "<part/>"
CLOSE = "</turn>\n"
_MARKER_ENDS = "(?:turn|text|part/|/turn)>"


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"<(?=\\*+{_MARKER_ENDS})", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\(?=\\*+{_MARKER_ENDS})", "<")


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", segment_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``segment``, the ``formatted`` text and its ``loss_spans``: the zero-based
    ``start`` and ``length``, in code points, of every text by ``trained_role``. A conversation with
    more than ``segment_turns`` rows continues in segments 1, 2 and so on, so that no task has to
    hold all of it; all its segments are flagged ``is_split``. Texts are never truncated, and empty
    input produces empty output.

    A null role or text is treated as empty. Rows are ordered by turn with nulls last, then by role
    and text; duplicates are kept. Rows with a null ``conv_id`` form one conversation.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(col(name), lit("")).alias(name) for name in ("role", "text")),
    )
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    segments = _collect_segments(keyed_turns, segment_turns)
    pieces = _render_pieces(_merge_by_role(col("turns")), trained_role)
    return segments.withColumn("pieces", pieces).select(
        "conv_id",
        "segment",
        "is_split",
        array_join("pieces.text", "").alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each original turn."""

    def parse_message(fields: Column) -> Column:
        role = unescape(substr(fields[0], lit(len(OPEN) + 1))).alias("role")
        return transform(
            split(fields[1], PART),
            lambda text: struct(role, unescape(text).alias("text")),
        )

    messages = array_remove(split(formatted, CLOSE), "")
    return flatten(
        transform(messages, lambda message: let(split(message, TEXT), parse_message))
    )


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by the loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span.length)),
    )


def _collect_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Collect each segment's sorted ``turns``. Only oversized conversations need row numbers.

    Split and unsplit conversations are aggregated separately, so a filter on ``is_split`` prunes
    the other branch.
    """

    def collect_turns(df: DataFrame, segment: Column, is_split: bool) -> DataFrame:
        return (
            df.groupBy("conversation.conv_id", segment.alias("segment"))
            .agg(sort_array(collect_list("turn")).alias("turns"))
            .withColumn("is_split", lit(is_split))
        )

    turn_counts = turns.groupBy("conversation").count()
    oversized_keys = broadcast_if_small(
        turn_counts.where(col("count") > segment_turns).select("conversation")
    )
    if oversized_keys.isEmpty():
        return collect_turns(turns, lit(0), False)
    # Add a unique tiebreaker so that duplicate rows can also be spread across range partitions.
    turns_to_split = materialize(
        turns.join(oversized_keys, "conversation", "left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    numbered = number_rows(turns_to_split, ["turn", "copy"], "place", ["conversation"])
    segment = floor((col("place") - 1) / segment_turns).cast("int")
    unsplit_turns = turns.join(oversized_keys, "conversation", "left_anti")
    return collect_turns(unsplit_turns, lit(0), False).unionByName(
        collect_turns(numbered, segment, True)
    )


def _merge_by_role(turns: Column) -> Column:
    """Merge consecutive sorted turns by the same role into messages of ``role`` and ``texts``."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        preceding = F.slice(messages, 1, size(messages) - 1)
        last = try_element_at(messages, lit(-1))
        merged = last.withField("texts", array_append(last.texts, turn.text))
        new_message = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        return when(last.role == turn.role, concat(preceding, array(merged))).otherwise(
            concat(messages, array(new_message))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        merge_turn,
    )


def _render_pieces(messages: Column, trained_role: str) -> Column:
    """Render messages as ordered ``text`` pieces, flagging those in the loss as ``trained``."""

    def make_piece(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_message(message: Column) -> Column:
        header = concat(lit(OPEN), escape(message.role), lit(TEXT))
        parts = transform(
            message.texts,
            lambda text, index: array(
                make_piece(when(index == 0, header).otherwise(PART)),
                make_piece(escape(text), message.role == trained_role),
            ),
        )
        return concat(flatten(parts), array(make_piece(lit(CLOSE))))

    return flatten(transform(messages, render_message))


def _loss_spans(pieces: Column) -> Column:
    def make_state(end: Column, spans: Column) -> Column:
        return struct(end.alias("end"), spans.alias("spans"))

    def update_state(acc: Column, piece: Column) -> Column:
        length = F.length(piece.text)
        span = array(struct(acc.end.alias("start"), length.alias("length")))
        spans = when(piece.trained, concat(acc.spans, span)).otherwise(acc.spans)
        return make_state(acc.end + length, spans)

    initial_state = make_state(
        lit(0), array().cast("array<struct<start:int,length:int>>")
    )
    return aggregate(pieces, initial_state, update_state, lambda acc: acc.spans)
