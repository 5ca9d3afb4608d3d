"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

    spark-submit corpus_pipeline.py CORPUS OUTPUT

See ``tillwater.llm.queries`` for the tables in the corpus directory. Each stage writes its output
to Parquet for the next stage to read, so losing an executor recomputes at most one stage.
"""

import argparse
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillwater.llm.decontamination import drop_contaminated
from tillwater.llm.jaccard import drop_near_duplicates
from tillwater.llm.line_dedup import remove_repeated_chunks
from tillwater.llm.packing import pack_documents
from tillwater.llm.queries import table, toxicity_model, word_encoder
from tillwater.llm.shingles import Similarity
from tillwater.scratch import create_scratch_dir
from tillwater.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Treat null text as empty."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines and drop any documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or empty are kept.
    """
    deduped = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    is_unchanged = col("n_chunks_removed") == 0
    text = col("text")
    columns = {name: col("original")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length(text)
        )
    return deduped.where(is_unchanged | text.rlike(r"\S")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster and all documents with no words."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences. Null or empty text yields only the end token."""
    return pack_documents(docs, word_encoder())


# Every stage except the last preserves its input columns, including any extra ones.
STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Each stage writes to ``output/<stage name>``, which must not already exist. If ``output`` is
    omitted, results go to a scratch directory that lasts until the application ends.
    """
    output = output or create_scratch_dir(spark)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = posixpath.join(output, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the results of the stages")
    args = parser.parse_args()
    sequences = run(build_session("corpus pipeline"), args.corpus, args.output)
    print(
        f"{sequences.count()} sequences in {posixpath.join(args.output, STAGES[-1][0])}"
    )


if __name__ == "__main__":
    main()
