"""Predict the probability that an order is returned."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.periods import DateRange
from starledger.plans.measures import COMPLETED, RETURNED
from starledger.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from starledger.sources.tables import Sources
from starledger.storage.scratch import materialize

FEATURES = [
    "channel",
    "shipment_mode",
    "segment",
    "size_band",
    "value_band",
    "discounted",
]
HASHED_FEATURES = 2**12
# L2 regularization strength, in units of orders. Prevents extreme scores for rare feature values.
PRIOR_ORDERS = 2.0


def predict_return_scores(
    sources: Sources, train_range: DateRange, score_range: DateRange
) -> DataFrame:
    """Predict return probabilities for the completed or returned orders in ``score_range``.

    Fits a logistic regression on those in ``train_range`` and returns
    ``order_id, returned, return_score``. All features are categorical or bucketed, so orders are
    pre-aggregated into one weighted row per feature and label combination, making the cost of the
    fit independent of order volume. Feature hashing gives unseen values a neutral score.
    """
    full_range = DateRange(
        min(train_range.first, score_range.first),
        max(train_range.last, score_range.last),
    )
    orders = materialize(
        build_order_features(sources).filter(full_range.holds("order_date"))
    )
    scoring_df = orders.filter(score_range.holds("order_date"))
    training_df = materialize(
        orders.filter(train_range.holds("order_date"))
        .groupBy(*FEATURES, F.col("returned").cast("double").alias("label"))
        .count()
    )
    order_count, return_count = training_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if not return_count or return_count == order_count:
        smoothed_rate = ((return_count or 0) + 1) / ((order_count or 0) + 2)
        return scoring_df.select(
            "order_id", "returned", F.lit(smoothed_rate).alias("return_score")
        )

    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        numFeatures=HASHED_FEATURES,
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_ORDERS / order_count,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    predictions = estimator.fit(hasher.transform(training_df)).transform(
        hasher.transform(scoring_df)
    )
    return predictions.select(
        "order_id", "returned", vector_to_array("probability")[1].alias("return_score")
    )


def build_order_features(sources: Sources) -> DataFrame:
    """Build the features available when an order is placed, plus the ``returned`` label."""
    order_value = F.sum(F.col("quantity") * F.col("unit_price"))
    basket_features = (
        sources[ORDER_ITEMS]
        .groupBy("order_id")
        .agg(
            _log_bucket(F.count("*"), base=2).alias("size_band"),
            _log_bucket(order_value, base=4).alias("value_band"),
            F.bool_or(F.col("discount_rate") > 0).alias("discounted"),
        )
    )
    status = F.col("order_status")
    finalized_orders = sources[ORDERS].filter(status.isin(COMPLETED, RETURNED))
    return (
        sources.link(ORDERS, CUSTOMERS)
        .join(finalized_orders, sources[CUSTOMERS])
        .join(basket_features, "order_id", "left")
        .select(
            "order_id", "order_date", *FEATURES, (status == RETURNED).alias("returned")
        )
    )


def _log_bucket(value: Column, base: int) -> Column:
    return F.floor(F.log(float(base), F.greatest(value, F.lit(1))))
