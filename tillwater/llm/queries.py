"""Queries that run each operator with its production settings on the tables in a corpus folder.

=========================  =======================================================
``documents.parquet``      ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels.parquet``         ``doc_id`` and ``toxic`` for some of the documents
``benchmark.parquet``      ``item_id`` and ``text`` of the evaluation items
``pages.parquet``          ``page_id`` and ``url``
``conversations.parquet``  ``conv_id``, ``turn``, ``role`` and ``text``
=========================  =======================================================
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwater.llm import chat, quality_rules, urls
from tillwater.llm.decontamination import flag_contaminated
from tillwater.llm.jaccard import jaccard_join
from tillwater.llm.license_templates import FAMILY_NAMES
from tillwater.llm.licenses import scan_licenses
from tillwater.llm.line_dedup import remove_repeated_chunks
from tillwater.llm.packing import pack_documents
from tillwater.llm.quality import evaluate_quality
from tillwater.llm.shingles import Similarity
from tillwater.llm.token_store import TokenStore
from tillwater.llm.tokens import Encoder
from tillwater.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from tillwater.operators.frames import literal_frame
from tillwater.scratch import create_scratch_dir

SITE_PRIORITY, PATTERN_PRIORITY = 1, 0

# Site-specific rules, as (verdict, host, path).
SITE_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)
# Host keywords blocked when no site rule matches: gambling, adult content, drug spam and ads.
BLOCKED_HOST_WORDS = (
    "bets casino poker adult porn xxx pills viagra ads spam tracker".split()
)
# Paths with no prose content, also blocked when no site rule matches.
BLOCKED_PATHS = (
    "/wp-admin/",
    "/cgi-bin/",
    "*/login^",
    "*/checkout^",
    "*.exe^",
    "*.zip^",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def word_encoder(tokenizer_folder: str | None = None) -> Encoder:
    """Load the production tokenizer: lowercase BPE with end-of-word markers and EOS id 2."""
    return Encoder.from_file(
        "word_bpe_49k.json", 2, tokenizer_folder, word_by_word=True
    )


def held_out() -> Column:
    """Return a predicate for the third of the documents held out for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out())
    return train_toxicity(table(spark, folder, "documents"), labels)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format every conversation as training text with its loss mask spans."""
    return chat.format_conversations(table(spark, folder, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text in the loss spans.

    This is a round-trip check of the formatter: the digests must equal those of the input. Partial
    SHA-256 digests cannot be merged, so the segments of a split conversation are aggregated into
    one row. Unsplit conversations are hashed without a further shuffle.
    """
    formatted = col("formatted")
    parsed = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns(formatted)
    )
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    segments = parsed.select(
        "conv_id",
        "segment",
        "is_split",
        size("turns").cast("long").alias("n_turns"),
        length(formatted).cast("long").alias("formatted_chars"),
        array_join(turn_texts, "").alias("turns"),
        array_join(chat.masked_texts(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
    )

    def concat_segments(name: str) -> Column:
        sorted_segments = sort_array(collect_list(struct("segment", name)))
        return array_join(sorted_segments[name], "").alias(name)

    reassembled = (
        segments.where("is_split")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("formatted_chars").alias("formatted_chars"),
            concat_segments("turns"),
            concat_segments("trained"),
        )
    )
    unsplit = segments.where(~col("is_split")).select(reassembled.columns)
    return unsplit.unionByName(reassembled).select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict with the matching site ``rule`` or fallback ``pattern``."""
    rules = [
        *((*rule, SITE_PRIORITY) for rule in SITE_RULES),
        *(
            (urls.BLOCK, f"*^{word}^*", "", PATTERN_PRIORITY)
            for word in BLOCKED_HOST_WORDS
        ),
        *((urls.BLOCK, "*", path, PATTERN_PRIORITY) for path in BLOCKED_PATHS),
    ]
    pages = table(spark, folder, "pages").select("page_id", "url")
    return urls.classify_urls(
        pages, literal_frame(spark, rules, urls.RULE_SCHEMA)
    ).select(
        "page_id",
        "host",
        "path",
        when(col("priority") == SITE_PRIORITY, col("rule")).alias("rule"),
        "verdict",
        when(col("priority") == PATTERN_PRIORITY, col("rule")).alias("pattern"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and ``predicted`` label."""
    scores = toxicity_model(spark, folder).score(table(spark, folder, "documents"))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 512, 1,024, 2,048 or 4,096 tokens."""
    return pack_documents(
        table(spark, folder, "documents"), word_encoder(tokenizer_folder)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and verdict. ``base_failed`` flags short or repetitive text."""
    report = (
        quality_rules.n_words,
        quality_rules.word_chars,
        quality_rules.n_symbols,
        quality_rules.n_dup_lines,
        quality_rules.n_repeat_words,
    )
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > quality_rules.MAX_REPEAT_PERCENT * n_words
    )
    return evaluate_quality(table(spark, folder, "documents"), report=report).select(
        "doc_id",
        *(metric.__name__ for metric in report),
        ((n_words < quality_rules.MIN_WORDS) | is_repetitive).alias("base_failed"),
        "kept",
    )


def stored_token_digests(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read back each one's offset, length and checksum.

    If no ``store`` folder is given, the files are temporary and last until the application ends.
    """
    docs = table(spark, folder, "documents")
    encoder = word_encoder(tokenizer_folder)
    stored = TokenStore.write(
        docs, encoder, store or create_scratch_dir(spark)
    ).documents()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 90 percent Jaccard similarity of three-word shingles."""
    return jaccard_join(
        table(spark, folder, "documents"), Similarity(shingle_words=3, percent=90)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    return flag_contaminated(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(
        table(spark, folder, "documents").select("doc_id", "text")
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses. The base metrics count only the four bare family names."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match.template < len(FAMILY_NAMES))
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.word).cast("long").alias("first_word"),
        array_max(base_matches.word).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )
