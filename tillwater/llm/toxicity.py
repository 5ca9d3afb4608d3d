"""Toxicity scoring with gradient-boosted trees and isotonic calibration.

The feature lexicons are learned from the labels, so the model works in any language with labelled
data. To prevent target leakage, which would make the trees overfit to incidental words, features
are computed out of fold: each fold uses a lexicon learned from the other folds. One fold is held
out from tree training for calibration.
"""

import json
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    ln,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwater.llm.rows import with_row_keys
from tillwater.llm.shingles import shingle_sets
from tillwater.llm.toxicity_features import (
    LOG_LIKELIHOOD_THRESHOLDS,
    FEATURES,
    Lexicon,
    features,
    stems,
    deobfuscate_words,
)
from tillwater.llm.words import Words, numbers, splitmix64, slice_bounds, slice_batches
from tillwater.operators.frames import literal_frame
from tillwater.scratch import materialize
from tillwater.sources import files

THRESHOLD = 0.7
FOLDS = 5
# A term is added to a lexicon only if at least this fraction of the texts containing it are toxic.
MIN_TOXIC_SHARE = 0.6

_CALIBRATION_FOLD = 0
_TRAINING_TASKS = 4
_FAMILY_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier.

    If the training data lacked either class, ``trees`` is None and every text scores ``base_rate``.
    """

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ToxicityModel":
        metadata = json.loads(
            files.read_text(spark, posixpath.join(model_dir, "model.json"))
        )
        if "lexicon" not in metadata:
            return cls(metadata["base_rate"])
        term_scores = metadata["lexicon"]
        return cls(
            metadata["base_rate"],
            Lexicon(
                pa.array(list(term_scores), pa.string()),
                np.array(list(term_scores.values())),
            ),
            GBTClassificationModel.load(posixpath.join(model_dir, "trees")),
            IsotonicRegressionModel.load(posixpath.join(model_dir, "calibration")),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory. The lexicon is stored as JSON for manual review."""
        metadata = {"base_rate": self.base_rate}
        if self.trees is not None:
            self.trees.save(posixpath.join(model_dir, "trees"))
            self.calibration.save(posixpath.join(model_dir, "calibration"))
            metadata["lexicon"] = dict(
                zip(self.lexicon.terms.to_pylist(), self.lexicon.evidence)
            )
        metadata_json = json.dumps(metadata, ensure_ascii=False, indent=1)
        files.create_text(spark, posixpath.join(model_dir, "model.json"), metadata_json)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

        The score depends only on the text, and a null text is treated as empty. Null and
        duplicate ids are passed through.
        """
        return self._scored(docs).select("doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with all input columns."""
        return self._scored(docs).where(col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        if self.trees is None:
            return with_row_keys(docs).withColumn("score", lit(self.base_rate))
        features_df = with_row_keys(docs).withColumn(
            "features", _feature_vector([self.lexicon], lit(0))
        )
        return self.calibration.transform(_with_raw_score(features_df, self.trees))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    n_trees: int = 20,
    tree_depth: int = 3,
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    At most ``max_examples`` labelled texts are used, sampled by a hash of their id, and the lexicon
    has at most ``max_terms`` entries. Labels with a null id or value are ignored. An id with
    conflicting labels counts as toxic. If an id has several texts, the first in sort order is used.
    Other columns of both tables are ignored.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    class_counts = np.zeros((FOLDS, 2), np.int64)
    for fold, label, count in examples.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not np.delete(class_counts, _CALIBRATION_FOLD, axis=0).sum(0).all():
        return ToxicityModel(base_rate)

    *out_of_fold_lexicons, lexicon = _learn_lexicons(examples, class_counts, max_terms)
    features_df = materialize(
        examples.withColumn(
            "features", _feature_vector(out_of_fold_lexicons, col("fold"))
        ).drop("text")
    )
    # Fix the partitioning and row order so the sampled split points and the model are reproducible.
    train_df = (
        features_df.where(col("fold") != _CALIBRATION_FOLD)
        .repartition(_TRAINING_TASKS, "family")
        .sortWithinPartitions("family", "label")
    )
    trees = GBTClassifier(
        maxIter=n_trees,
        maxDepth=tree_depth,
        stepSize=0.2,
        minInstancesPerNode=3,
        seed=0,
    ).fit(train_df)
    holdout_df = _with_raw_score(
        features_df.where(col("fold") == _CALIBRATION_FOLD), trees
    )
    return ToxicityModel(base_rate, lexicon, trees, _calibrate(holdout_df))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicate by ``family`` and ``label``, and assign each a ``fold``.

    ``family`` is the MinHash of a text's shingles, which most near-duplicates share. Without
    deduplication, every word of a repeated toxic text would look like a recurring toxicity signal.
    """

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_shingles = shingle_sets(batch["text"], _FAMILY_SHINGLE_WORDS)
            minhashes = np.array(
                [
                    splitmix64(shingles).min(initial=2**64 - 1)
                    for shingles in doc_shingles
                ],
                np.uint64,
            )
            yield batch.append_column("family", pa.array(minhashes.view(np.int64)))

    label = (col("toxic").cast("int") > 0).cast("int").alias("label")
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), label)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return materialize(
        with_row_keys(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .mapInArrow(add_minhash, "text string, label int, family long")
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod("family", lit(FOLDS)))
    )


def _learn_lexicons(
    examples: DataFrame, class_counts: np.ndarray, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""
    count_cols = [
        f"{class_name}_in_{fold}"
        for fold in range(FOLDS)
        for class_name in ("clean", "toxic")
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"])
            words = words.respelled(deobfuscate_words(words.vocabulary)[0])
            col_indices = 2 * numbers(batch["fold"]) + numbers(batch["label"])
            for terms in (words, words.respelled(stems(words.vocabulary))):
                text_indices, codes, _ = terms.distinct()
                counts = np.zeros((len(count_cols), len(terms.vocabulary)), np.int64)
                np.add.at(counts, (col_indices[text_indices], codes), 1)
                yield pa.record_batch(
                    {"term": terms.vocabulary, **dict(zip(count_cols, counts))}
                )

    def score_terms(folds: list[int]) -> Column:
        clean_count, toxic_count = (
            sum(F.sum(count_cols[2 * fold + label]) for fold in folds)
            for label in (0, 1)
        )
        base_rate = (class_counts[folds, 1].sum() + 0.5) / (
            class_counts[folds].sum() + 1
        )
        return _log_likelihood_ratio(toxic_count, clean_count, float(base_rate))

    fold_sets = [
        [fold for fold in range(FOLDS) if fold != held_out]
        for held_out in range(FOLDS + 1)
    ]
    max_score = array_max("evidence")
    top_terms = (
        examples.mapInArrow(
            count_terms, "term string, " + ", ".join(f"{n} long" for n in count_cols)
        )
        .groupBy("term")
        .agg(array(*map(score_terms, fold_sets)).alias("evidence"))
        .where(max_score >= LOG_LIKELIHOOD_THRESHOLDS[0])
        .orderBy(max_score.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    terms = pa.array([row.term for row in top_terms], pa.string())
    score_matrix = np.array([row.evidence for row in top_terms]).reshape(
        -1, len(fold_sets)
    )
    return [Lexicon(terms, scores) for scores in score_matrix.T]


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the base rate."""
    toxic_rate = try_divide(toxic_count, toxic_count + clean_count)
    clean_contribution = zeroifnull(
        clean_count * ln((1 - toxic_rate) / (1 - base_rate))
    )
    is_predictive = (
        (toxic_count > 1) & (toxic_rate >= MIN_TOXIC_SHARE) & (toxic_rate > base_rate)
    )
    return when(
        is_predictive, toxic_count * ln(toxic_rate / base_rate) + clean_contribution
    ).otherwise(0.0)


def _feature_vector(lexicons: Sequence[Lexicon], lexicon_index: Column) -> Column:
    """Build the feature vector for ``text``, using the lexicon at each row's ``lexicon_index``."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        feature_matrix = np.zeros((len(texts), len(FEATURES)))
        for index, lexicon in enumerate(lexicons):
            row_indices = np.flatnonzero(numbers(lexicon_indices) == index)
            selected_texts = texts.take(row_indices)
            for bounds in slice_bounds(selected_texts):
                feature_matrix[row_indices[bounds]] = features(
                    selected_texts[bounds], lexicon
                )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), feature_matrix.ravel()
        )

    return array_to_vector(extract_features("text", lexicon_index))


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )


def _calibrate(holdout_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of the labels on ``raw_score``.

    Anchor points at 0 and 1 keep the fit defined however small the holdout set is.
    """
    anchors = literal_frame(
        holdout_df.sparkSession, [(0.0, 0), (1.0, 1)], "raw_score double, label int"
    )
    toxic_rates = (
        holdout_df.select(anchors.columns)
        .union(anchors)
        .groupBy("raw_score")
        .agg(avg("label").alias("label"), F.count("*").alias("examples"))
    )
    return IsotonicRegression(
        featuresCol="raw_score", predictionCol="score", weightCol="examples"
    ).fit(toxic_rates)
