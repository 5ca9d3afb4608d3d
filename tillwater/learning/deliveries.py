"""Prediction, at ship time, of whether a shipment will miss its estimated delivery."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, weekday

from tillwater.functions.text import normalize_name
from tillwater.functions.times import DAY, elapsed, utc_date
from tillwater.learning.classifier import (
    TRAINING,
    base_rate,
    fit_classifier,
    log_size,
    with_target_encoding,
)

PRIOR_SHIPMENTS = 20

_TARGET_ENCODING_KEYS = {
    "carrier_record": ["carrier"],
    "promise_record": ["carrier", "promised_days"],
}


def late_delivery_risk(shipping: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``late`` and its predicted ``probability`` for shipments sent at or after the cutoff.

    The model is trained only on shipments delivered before the cutoff. Its features are the
    carrier's target-encoded late rate (overall and per promised transit time), the promised transit
    time itself, and whether the shipment was sent on a weekend.
    """
    delivered = shipping.dropna(
        subset=["shipped_at", "estimated_delivery", "delivered_at"]
    )
    shipments = delivered.withColumns(
        {
            "carrier": normalize_name("carrier"),
            "promised_days": F.round(
                elapsed("shipped_at", "estimated_delivery", DAY)
            ).cast("long"),
            "late": col("delivered_at") > col("estimated_delivery"),
            TRAINING: greatest("shipped_at", "delivered_at") < cutoff,
        }
    )
    prior_rate = base_rate(shipments, "late")
    for name, keys in _TARGET_ENCODING_KEYS.items():
        shipments = with_target_encoding(
            shipments, name, keys, "late", prior_rate, PRIOR_SHIPMENTS
        )

    is_weekend = (weekday(utc_date("shipped_at")) >= 5).cast("int")
    features = [*map(col, _TARGET_ENCODING_KEYS), log_size("promised_days"), is_weekend]
    probability = fit_classifier(shipments.where(TRAINING), "late", features)
    holdout = shipments.where(col("shipped_at") >= cutoff)
    return holdout.select("shipping_id", "late", probability.alias("probability"))
