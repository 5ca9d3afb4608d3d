"""Tests for the toxicity classifier. All abusive texts are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    random_words,
)
from tillwater.llm import queries
from tillwater.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from tillwater.llm.toxicity_features import FEATURES, Lexicon, features
from tillwater.operators.frames import literal_frame

VOCABULARY = random_words(random.Random(15), 400)
INSULTS = ["zorqwax", "quzzjyx", "wyxxoch", "jazqyk"]


def text(rng: random.Random, is_toxic: bool, length: int = 60) -> str:
    words = rng.choices(VOCABULARY, k=length) + rng.sample(INSULTS, 3 * is_toxic)
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return literal_frame(spark, rows, "doc_id long, toxic int").withColumn(
        "text", lit("x")
    )


def test_features_are_nonzero_only_for_matching_text():
    texts = [
        "You ID10T, stuuupid fool!!",
        "",
        "words for you",
        "moron a b c d e f your gnarly",
    ]
    lexicon = Lexicon(pa.array(["fool", "gnarl-"]), np.array([9.0, 5.0]))
    feature_matrix = features(pa.array(texts), lexicon)
    toxic, empty, neutral, untargeted = (
        dict(zip(FEATURES, row)) for row in feature_matrix
    )
    assert (
        toxic["listed_density"]
        == toxic["disguise_rate"]
        == toxic["disguised_hit_density"]
        == 0.5
    )
    assert (toxic["firm_words_variety"], toxic["certain_words_variety"]) == (1, 0)
    assert (toxic["addressed_hit_density"], toxic["listed_peak"]) == (0.75, 2)
    assert (toxic["capital_rate"], toxic["exclamation_rate"]) == (0.25, 0.5)
    assert not any(empty.values())
    assert {name for name, value in neutral.items() if value} == {
        "second_person_density"
    }
    assert (untargeted["addressed_hit_density"], untargeted["weak_stems_variety"]) == (
        0,
        1,
    )


def test_model_tolerates_edge_case_labels_and_detects_insults_in_unseen_texts(
    spark, tmp_path
):
    rng = random.Random(16)
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    training_rows = [
        (n, text(rng, is_toxic, rng.choice([30, 60, 100])))
        for n, is_toxic in label_rows
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (9001, 0), (9004, 0), (777, 1)]
    model = train_toxicity(
        documents(spark, training_rows + EDGE_CASE_ROWS),
        labels(spark, label_rows + edge_case_labels),
    )

    clean = [(n, text(rng, False)) for n in range(50)]
    clean += [(98, text(rng, False, 400_000)), *EDGE_CASE_ROWS]
    toxic = [(100 + n, text(rng, True).upper()) for n in range(50)]
    toxic.append((199, " ".join(text(rng, True) for _ in range(3000))))
    docs_df = documents(spark, clean + toxic)
    scores = model.score(docs_df).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert Counter((row.doc_id, row.score >= THRESHOLD) for row in scores) == Counter(
        (row[0], row in toxic) for row in clean + toxic
    )
    model.save(spark, str(tmp_path))
    filtered_df = ToxicityModel.load(spark, str(tmp_path)).drop_toxic(docs_df)
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean)
    assert_preserves_columns(filtered_df)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_score_is_zero_without_toxic_training_examples(spark, marks):
    docs_df = documents(spark, [(1, "you idiot")])
    assert train_toxicity(docs_df, labels(spark, marks)).score(docs_df).collect() == [
        (1, 0.0)
    ]


def test_held_out_labels_are_excluded_from_training(spark, corpus, monkeypatch):
    monkeypatch.setattr(queries, "train_toxicity", lambda docs_df, labels_df: labels_df)
    hash_bucket = crc32(col("doc_id").cast("string")) % 3
    training_buckets_df = (
        queries.toxicity_model(spark, corpus).select(hash_bucket).distinct()
    )
    assert sorted(training_buckets_df.collect()) == [(0,), (2,)]


def test_held_out_accuracy_and_calibration(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scores_df = queries.toxicity_scores(spark, corpus_dir).where("held_out")
    predictions = scores_df.join(
        queries.table(spark, corpus_dir, "labels"), "doc_id"
    ).toPandas()
    assert predictions.predicted[predictions.toxic == 1].mean() > 0.93
    assert predictions.toxic[predictions.predicted == 1].mean() > 0.97
    assert ((predictions.score - predictions.toxic) ** 2).mean() < 0.01
