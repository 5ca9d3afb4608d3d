"""Predict ratings and extract complaint topics from review text."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    trim,
)

from tillwater.functions.rules import out_of_range
from tillwater.model.shop import REVIEWS
from tillwater.operators.joins import lookup
from tillwater.operators.versions import top_per_key
from tillwater.scratch import materialize

RATING_FIELD = REVIEWS["rating"]
NUM_WORD_FEATURES = 2**15
RIDGE_PENALTY = 0.02

LOW_RATING = 2
# Minimum word weight, used for words that are no more common in low-rated reviews than in others.
NEUTRAL_WORD_WEIGHT = 0.02
WORDS_PER_LABEL = 3

_LETTERS = r"\p{L}\p{M}\p{N}"
_SYMBOLS = r"\p{So}"


def words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase words. Symbols such as emoji count as words."""
    return regexp_extract_all(lower(text), lit(f"[{_LETTERS}]+|{_SYMBOLS}"), 0)


def predict_ratings_from_text(reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a ``predicted_rating`` for each review with text created on or after the cutoff.

    The model is a ridge regression trained on earlier reviews. Term frequencies are L1-normalized,
    so review length does not bias the prediction.
    """
    hashed = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_WORD_FEATURES
    ).transform(
        _filter_valid_reviews(reviews).withColumn("words", words("review_text"))
    )
    features_df = Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(
        hashed
    )
    train_df = features_df.where(col("created_at") < cutoff)
    test_df = features_df.where(col("created_at") >= cutoff)
    if train_df.isEmpty():
        predictions = test_df.withColumn(
            "prediction", lit((RATING_FIELD.minimum + RATING_FIELD.maximum) / 2)
        )
    else:
        ridge = LinearRegression(
            labelCol="rating", regParam=RIDGE_PENALTY, tol=1e-4, maxIter=50
        )
        predictions = ridge.fit(train_df).transform(test_df)
    clipped_rating = least(
        greatest("prediction", lit(RATING_FIELD.minimum)), lit(RATING_FIELD.maximum)
    )
    return predictions.select(
        "review_id", "rating", clipped_rating.alias("predicted_rating")
    )


def complaint_topics(
    reviews: DataFrame, products: DataFrame, num_topics: int
) -> DataFrame:
    """Count low-rated reviews per complaint topic and product.

    Every low-rated review with text is assigned one topic. Reviews are clustered on all their
    words, each weighted by how specific it is to low ratings, so words that satisfied customers
    also use have little effect. Each topic is labelled with its top words by weighted frequency.
    """
    tokenized = _filter_valid_reviews(reviews).select(
        "product_id",
        (col("rating") <= LOW_RATING).alias("low"),
        array_distinct(words("review_text")).alias("words"),
    )
    weights = materialize(_compute_word_weights(tokenized))
    clustered = _cluster_reviews(tokenized.where("low"), weights, num_topics)
    product_counts = clustered.groupBy("topic", "product_id").agg(
        count("*").alias("reviews")
    )
    topic_counts = product_counts.groupBy("topic").agg(
        F.sum("reviews").alias("topic_reviews")
    )
    labelled_topics = topic_counts.join(
        _label_topics(clustered, weights), "topic", "left"
    ).fillna({"label": ""})
    with_category = product_counts.join(
        products.select("product_id", "category_id"), "product_id", "left"
    )
    return lookup(with_category, labelled_topics, "topic").select(
        "topic", "label", "topic_reviews", "category_id", "product_id", "reviews"
    )


def _filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.where(
        ~out_of_range(RATING_FIELD, col("rating")) & (trim("review_text") != "")
    )


def _compute_word_weights(reviews: DataFrame) -> DataFrame:
    """Compute a ``weight`` for each ``word`` that appears in low-rated reviews.

    The weight is the fraction of its low-rated occurrences above the count expected from other
    reviews, scaled down for words that are rare or appear in nearly every complaint.
    """
    low_count = col("low")
    count_exprs = [count_if("low").alias("low"), count("*").alias("all")]
    total_low, total_reviews = reviews.agg(*count_exprs).first()
    expected_count = (col("all") - low_count) * (
        total_low / max(total_reviews - total_low, 1)
    )
    specificity = greatest(1 - expected_count / low_count, lit(NEUTRAL_WORD_WEIGHT))
    weight = specificity * log1p(low_count) * log1p(total_low / low_count)
    word_counts = (
        reviews.select("low", explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    return word_counts.where(low_count > 0).select("word", weight.alias("weight"))


def _cluster_reviews(
    complaints: DataFrame, weights: DataFrame, num_topics: int
) -> DataFrame:
    """Assign each review a ``topic`` using k-means on weighted bag-of-words vectors."""
    if weights.isEmpty():
        return complaints.withColumn("topic", lit(0))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="marks", numFeatures=NUM_WORD_FEATURES, binary=True
    )
    hashed = hashing_tf.transform(weights.withColumn("words", array("word")))
    # On a hash collision, use the mean weight of the colliding words.
    indicators = col("marks")
    sums, counts = hashed.agg(
        Summarizer.sum(indicators, col("weight")), Summarizer.sum(indicators)
    ).first()
    scaling_vector = Vectors.dense(sums.toArray() / counts.toArray().clip(1))
    stages = [
        hashing_tf,
        ElementwiseProduct(
            scalingVec=scaling_vector, inputCol="marks", outputCol="weighted"
        ),
        Normalizer(inputCol="weighted", outputCol="features"),
        # The block solver fails when there are fewer distinct reviews than topics.
        KMeans(k=num_topics, predictionCol="topic", solver="row", seed=1),
    ]
    model = Pipeline(stages=stages).fit(complaints)
    return materialize(model.transform(complaints).select(*complaints.columns, "topic"))


def _label_topics(clustered: DataFrame, weights: DataFrame) -> DataFrame:
    grouped_words = clustered.select("topic", explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    order_by = [desc(col("count") * col("weight")), "word"]
    weighted = lookup(grouped_words.count(), weights, "word")
    top_words = top_per_key(weighted, ["topic"], order_by, WORDS_PER_LABEL, "rank")
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " / ").alias("label")
    )
