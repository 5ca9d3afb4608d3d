"""Evaluate the models on holdout periods against simple baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql.functions import col, when

from tests.support import at, run_reference_query, make_df, record, rows, write_export
from tillwater.learning import deliveries, loyalty, queries, recommender, returns
from tillwater.model.shop import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SHIPPING,
)
from tillwater.operators.frames import literal_frame
from tillwater.session import map_concurrently
from tillwater.sources.export import Export

# For each model: the reference query for its observed values and the valid range of its last column.
LABEL_SPECS = {
    queries.predict_repeat_purchase: ("repeat_purchases", 0, 1),
    queries.predict_order_returns: ("recent_returns", 0, 1),
    queries.predict_late_delivery: ("recent_deliveries", 0, 1),
    queries.predict_review_rating: ("recent_ratings", 1, 5),
    queries.forecast_category_demand: ("recent_demand", 0, 1e18),
    queries.cluster_customers: ("customer_measures", 0, 4),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop(request, data_dir) -> str:
    return str(data_dir / request.param)


def rmse(pairs) -> float:
    return math.sqrt(
        np.mean([(label - prediction) ** 2 for label, prediction in pairs])
    )


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (queries.predict_repeat_purchase, 0.70),
        (queries.predict_order_returns, 0.60),
        (queries.predict_late_delivery, 0.72),
    ],
)
def test_roc_auc_meets_threshold(spark, shop, query, least_area):
    scored_pdf = pd.DataFrame(
        [row[-2:] for row in rows(query(spark, shop))], columns=["label", "p"]
    )
    positives = scored_pdf.label.sum()
    negatives = (~scored_pdf.label).sum()
    u_statistic = (
        scored_pdf.p.rank()[scored_pdf.label].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= least_area


def test_future_data_does_not_leak_into_predictions(spark, exports):
    export = Export(spark, exports[0])
    orders_df, items_df, products_df = map(
        export.current, (ORDERS, ORDER_ITEMS, PRODUCTS)
    )
    shipping_df = export.current(SHIPPING).dropna(subset="delivered_at")
    cutoff = queries.MAY_START

    def overwrite_from_cutoff(df, time_column: str, column: str, value):
        return df.withColumn(
            column, when(col(time_column) >= cutoff, value).otherwise(col(column))
        )

    cases = [
        (
            lambda df: returns.return_risk(df, items_df, products_df, cutoff),
            orders_df.where(col("order_status").isin("DELIVERED", "RETURNED")),
            ("created_at", "order_status", "RETURNED"),
        ),
        (
            lambda df: deliveries.late_delivery_risk(df, cutoff),
            shipping_df,
            ("shipped_at", "delivered_at", at(0)),
        ),
        (
            lambda df: loyalty.repeat_purchase_probability(
                df, cutoff, timedelta(days=30)
            ),
            orders_df,
            ("created_at", "customer_id", 1),
        ),
    ]

    def assert_no_leakage(case) -> None:
        predict, df, change = case
        before, after = (
            rows(predict(input_df))
            for input_df in (df, overwrite_from_cutoff(df, *change))
        )
        assert [row[-2] for row in before] != [row[-2] for row in after]
        assert [row[-1] for row in before] == pytest.approx(
            [row[-1] for row in after], abs=1e-9
        )

    map_concurrently(spark, assert_no_leakage, cases)


def test_rating_predictions_beat_mean_baseline(spark, shop):
    ((mean,),) = run_reference_query("earlier_mean_rating", shop)
    predictions = rows(
        queries.predict_review_rating(spark, shop), "rating", "predicted_rating"
    )
    assert rmse(predictions) <= 0.75 * rmse((rating, mean) for rating, _ in predictions)


def test_rating_prediction_uses_full_text_and_is_case_insensitive(spark, tmp_path):
    filler = "thing " * 2000
    train_examples = [("great thing", 5), ("awful thing", 1)] * 10
    holdout_texts = [
        "great",
        "GREAT",
        "never seen",
        f"{filler} great",
        f"{filler} awful",
        "awful",
    ]
    reviews = [
        record(REVIEWS, 100 + key, review_text=text, rating=rating)
        for key, (text, rating) in enumerate(train_examples)
    ] + [
        record(REVIEWS, key, review_text=text, created_at=queries.MAY_START)
        for key, text in enumerate(holdout_texts)
    ]
    predictions = rows(
        queries.predict_review_rating(
            spark, write_export(tmp_path, src_reviews=reviews)
        )
    )
    positive, uppercase, unseen, long_positive, long_negative, negative = (
        row[-1] for row in predictions
    )
    assert positive == uppercase > unseen > negative and long_positive > long_negative


def test_forecast_beats_seasonal_naive_baseline(spark, shop):
    demand = {
        (category, day): units
        for category, day, units in run_reference_query("category_demand", shop)
    }
    forecast = rows(queries.forecast_category_demand(spark, shop))

    def get_baseline_date(day):
        return day - timedelta(weeks=(day - queries.FORECAST_START).days // 7 + 1)

    baseline = [
        (units, demand.get((key, get_baseline_date(day)), 0))
        for key, day, units, _ in forecast
    ]
    assert rmse(row[2:] for row in forecast) <= 0.95 * rmse(baseline)


def test_customer_segments_have_low_within_cluster_variance(spark, shop):
    customers = np.array(rows(queries.cluster_customers(spark, shop)), dtype=float)
    log_features = np.log1p(customers[:, 1:4].clip(0))
    segments = customers[:, 4].astype(int)
    scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled_features[segments == segment].mean(0) for segment in range(5)]
    )
    nearest_centroid = ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.35 * (
        scaled_features**2
    ).sum()


def purchases(export: str) -> tuple[dict[int, set[int]], set[tuple[int, int]]]:
    """Return each customer's pre-cutoff products and the purchases made on or after the cutoff."""
    histories, holdout = defaultdict(set), set()
    for customer, product, before_cutoff in run_reference_query("purchases", export):
        if before_cutoff:
            histories[customer].add(product)
        else:
            holdout.add((customer, product))
    return histories, holdout


def test_recommends_ten_unpurchased_products_per_customer_when_available(
    spark, exports
):
    def assert_valid_recommendations(export: str) -> None:
        histories, _ = purchases(export)
        catalogue = set().union(*histories.values())
        recs_by_customer = defaultdict(list)
        for customer, *recommendation in rows(
            queries.recommend_products(spark, export)
        ):
            recs_by_customer[customer].append(recommendation)
        assert recs_by_customer.keys() == {
            customer for customer in histories if histories[customer] != catalogue
        }
        for customer, recommendations in recs_by_customer.items():
            ranks, products, scores = zip(*recommendations)
            eligible = catalogue - histories[customer]
            assert ranks == tuple(range(1, min(10, len(eligible)) + 1))
            assert len(set(products) & eligible) == len(ranks)
            assert list(scores) == sorted(scores, reverse=True)

    map_concurrently(spark, assert_valid_recommendations, exports)


def test_recommendations_match_dense_reference_on_skewed_data(spark):
    rng = random.Random(1)
    num_products, top_k = 10_050, 10
    histories = [
        rng.sample(range(start, start + 30), rng.randint(1, 13))
        for start in (0, 20, 50) * 16
    ] + [rng.sample(range(num_products), 10_020), list(range(3, num_products))]
    interactions = np.array(
        [np.isin(np.arange(num_products), history) for history in histories], float
    )
    pairs = [
        (customer, product)
        for customer, history in enumerate(histories)
        for product in history
    ]
    purchases_df = literal_frame(spark, pairs, "customer_id long, product_id long")

    def init_embedding_value(product: int, dim: int) -> float:
        seed = xxhash.xxh64_intdigest(product.to_bytes(8, "little"), 42)
        return (
            int.from_bytes(xxhash.xxh64_digest(b"axis_%d" % dim, seed), signed=True)
            / 2**63
        )

    dims = range(recommender.EMBEDDING_DIM)
    product_embeddings = np.array(
        [
            [init_embedding_value(product, dim) for dim in dims]
            for product in range(num_products)
        ]
    )
    for _ in range(recommender.EMBEDDING_ITERATIONS + 1):
        customer_embeddings = (
            interactions @ product_embeddings / interactions.sum(1)[:, None]
        )
        product_embeddings = (
            interactions.T @ customer_embeddings / interactions.sum(0).clip(1)[:, None]
        )
    actual = [
        embedding
        for _, embedding in rows(recommender.compute_customer_embeddings(purchases_df))
    ]
    assert np.allclose(
        actual,
        customer_embeddings - np.average(customer_embeddings, 0, interactions.sum(1)),
        rtol=0,
        atol=1e-12,
    )

    segments_df = recommender.cluster_customers(purchases_df, 4)
    segments = np.array([segment for _, segment in rows(segments_df)])
    prior = interactions.sum(0) * recommender.PRIOR_PURCHASES / interactions.sum()
    expected = []
    for customer, segment in enumerate(segments):
        ranking = np.argsort(
            -(interactions[segments == segment].sum(0) + prior), kind="stable"
        )
        top_products = ranking[
            (interactions[customer, ranking] == 0) & (prior[ranking] > 0)
        ][:top_k]
        expected += [
            (customer, rank, product) for rank, product in enumerate(top_products, 1)
        ]
    assert (
        rows(
            recommender.recommend_from_segments(purchases_df, segments_df, top_k).drop(
                "score"
            )
        )
        == expected
    )


def test_recommendations_approach_popularity_baseline_with_higher_coverage(spark, shop):
    histories, holdout = purchases(shop)
    buyer_counts = Counter(
        product for products in histories.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, products in histories.items()
        for product in islice(
            (candidate for candidate in best_sellers if candidate not in products), 10
        )
    }
    recommended = set(
        rows(queries.recommend_products(spark, shop), "customer_id", "product_id")
    )
    assert len(recommended & holdout) >= 0.9 * len(baseline & holdout)
    assert len({product for _, product in recommended}) >= 2 * len(
        {product for _, product in baseline}
    )


def test_all_complaints_are_assigned_topics_when_texts_are_unique(spark, tmp_path):
    # The reviews are synthetic.
    templates = [
        "The lid arrived cracked after {} days",
        "the shirt runs {} sizes too small",
    ]
    reviews = [
        record(
            REVIEWS, key, product_id=key % 2, review_text=templates[key % 2].format(key)
        )
        for key in range(200)
    ] + [record(REVIEWS, 200, product_id=2, review_text="?!")]
    topics_df = queries.review_complaint_topics(
        spark, write_export(tmp_path, src_reviews=reviews), 2
    )
    assert rows(topics_df, "product_id", "reviews") == [(0, 100), (1, 100), (2, 1)]
    assert rows(topics_df.where("product_id < 2"), "topic") == [(0,), (1,)]


def test_groups_complaints_by_topic_and_excludes_positive_reviews(spark, tmp_path):
    # The reviews are synthetic.
    reviews = [
        (1, 1, "Arrived cracked, came on Monday"),
        (1, 2, "Came on Monday. The lid ARRIVED cracked!"),
        (2, 1, "Runs too small"),
        (404, 2, "Runs far too small; came on Monday"),
        (3, 5, "Lovely, came on Monday"),
    ] * 4
    export = write_export(
        tmp_path,
        bronze_products=[
            record(PRODUCTS, key, category_id=10 * key) for key in (1, 2, 3)
        ],
        src_reviews=[
            record(REVIEWS, key, product_id=product, rating=rating, review_text=text)
            for key, (product, rating, text) in enumerate(reviews)
        ],
    )
    topics_df = queries.review_complaint_topics(spark, export, topics=2)
    assert rows(topics_df.drop("topic")) == [
        ("arrived / cracked / lid", 8, 10, 1, 8),
        ("runs / small / too", 8, 20, 2, 4),
        ("runs / small / too", 8, None, 404, 4),
    ]


def test_injected_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    rng = random.Random(1)

    def make_order(key, customer, **overrides):
        defaults = {
            "total_amount": str(rng.randint(40, 60)),
            "shipping_address": f"{customer} Elm Row",
            "created_at": at(key),
        }
        return record(ORDERS, key, customer_id=customer, **defaults | overrides)

    orders = [make_order(key, key % 100) for key in range(1000)]
    orders += [
        make_order(2000, 1, total_amount="9000"),
        make_order(2001, 2, shipping_address="Dock 9"),
    ]
    orders += [make_order(key, 3, created_at=at(-5)) for key in (2002, 2003, 2004)]
    failed_payments = [
        record(PAYMENTS, key, order_id=7, payment_status="FAILED") for key in range(6)
    ]
    export = write_export(tmp_path, src_orders=orders, src_payments=failed_payments)

    scored_df = queries.flag_unusual_orders(spark, export)
    flagged = dict(rows(scored_df.where("flagged"), "order_id", "main_reason"))
    expected = {
        7: "payment",
        2000: "amount",
        2001: "address",
        2002: "timing",
        2004: "timing",
    }
    assert expected.items() <= flagged.items()
    assert scored_df.count() == len(orders) and len(flagged) <= 11


@pytest.mark.parametrize(
    "query", [queries.review_complaint_topics, queries.flag_unusual_orders]
)
def test_unsupervised_models_handle_edge_cases_and_empty_tables(spark, exports, query):
    realistic_rows, _, empty_rows = map_concurrently(
        spark, lambda export: rows(query(spark, export)), exports
    )
    assert realistic_rows and not empty_rows


def test_late_delivery_risk_handles_unseen_carrier(spark):
    def make_shipment(key, carrier, shipped_hour, days_late):
        timestamps = {
            "shipped_at": at(shipped_hour),
            "estimated_delivery": at(shipped_hour, days=3),
        }
        delivered_at = at(shipped_hour, days=3 + days_late)
        return record(
            SHIPPING, key, carrier=carrier, delivered_at=delivered_at, **timestamps
        )

    train = [make_shipment(key, "Slow", 0, 1) for key in range(10, 30)]
    train += [make_shipment(key, "Fast", 0, 0) for key in range(30, 50)]
    holdout = [
        make_shipment(key, carrier, 500, 0)
        for key, carrier in enumerate([" SLOW ", "New", "fast"])
    ]
    predictions = rows(
        deliveries.late_delivery_risk(
            make_df(spark, SHIPPING.schema, train + holdout), at(400)
        )
    )
    slow, unseen, fast = (probability for *_, probability in predictions)
    assert 1 > slow > unseen > fast > 0
