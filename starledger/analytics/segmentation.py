"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.analytics.customers import summarize_purchase_history
from starledger.functions.dates import date_literal
from starledger.plans.star import Star
from starledger.session import run_concurrently
from starledger.storage.scratch import materialize

FEATURES = ("recency_days", "completed_orders", "net_revenue")


def cluster_customers_by_rfm(
    star: Star, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Return ``customer_id``, the three ``FEATURES`` and a zero-based ``cluster`` for each buyer.

    Features are log-scaled, so a few very large accounts do not dominate the clustering, and then
    standardized. K-means can converge to a poor local optimum, so it runs with ``n_init``
    different seeds and the model with the lowest training cost is used.
    """
    recency = F.datediff(date_literal(star.calendar.end), "last_order_date")
    history = summarize_purchase_history(star).withColumn("recency_days", recency)
    buyers = materialize(history.select("customer_id", *FEATURES))

    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in FEATURES
    ]
    stats = buyers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return buyers.withColumn("cluster", F.lit(0))

    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = (
        KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=n_clusters,
            maxIter=50,
            tol=1e-3,
            predictionCol="cluster",
        )
        for seed in range(n_init)
    )
    models = run_concurrently(
        star.spark, (partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
