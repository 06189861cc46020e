"""Model quality and data leakage tests for clustering, forecasting and return prediction."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger import Calendar, DateRange, Sources, SourceStar
from starledger.analytics import jobs
from starledger.analytics.forecast import forecast_kpis
from starledger.analytics.returns import predict_return_scores
from starledger.analytics.segmentation import cluster_customers_by_rfm
from starledger.periods import DEFAULT_CALENDAR
from starledger.plans.kpis import KPIS
from starledger.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from tests.small_shop import WEEK, day, parse_dataframe
from tests.support import query_duckdb, collect_rows, collect_sorted

CUTOFF = date(2026, 5, 21)


def compute_cluster_metrics(rows):
    """Return the share of points nearest their own centroid and the unexplained variance ratio."""
    points = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(min=0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(points)), labels]
    return (sq_distances.argmin(axis=1) == labels).mean(), sq_errors.sum() / (
        points**2
    ).sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_use_exact_features(spark, data_dir, scale):
    rows = collect_sorted(jobs.customer_value_clusters(spark, str(data_dir / scale)))
    sql = """SELECT customer_id, DATE '2026-06-18' - max(dated), count(*), sum(net)
        FROM sold_orders GROUP BY customer_id"""
    assert [row[:4] for row in rows] == sorted(query_duckdb(data_dir / scale, sql))
    nearest_centroid_share, unexplained_variance = compute_cluster_metrics(rows)
    assert nearest_centroid_share >= 0.97 and unexplained_variance <= 0.35


def test_clustering_converges_on_edge_case_data(spark, odd_dir):
    assert (
        compute_cluster_metrics(
            collect_rows(jobs.customer_value_clusters(spark, odd_dir))
        )[0]
        >= 0.97
    )


def test_five_distinct_feature_vectors_form_five_clusters_despite_duplicates(
    spark, sources
):
    prices = ["1.00"] * 300 + ["1.01", "1.02", "900.00", "900.01"]
    row_templates = {
        CUSTOMERS: "{n},2025-01-29,US,consumer,active",
        ORDERS: "{n},{n},2025-02-01,web,standard,completed",
        ORDER_ITEMS: "{n},{n},1,1,{price},0",
    }
    tables = {
        table: parse_dataframe(
            spark,
            table,
            " ".join(template.format(n=n, price=p) for n, p in enumerate(prices)),
        )
        for table, template in row_templates.items()
    }
    clusters_df = cluster_customers_by_rfm(SourceStar(sources.replace(tables), WEEK))
    assert collect_sorted(clusters_df.select("cluster").distinct()) == [
        (n,) for n in range(5)
    ]


@pytest.mark.parametrize(("days", "clusters"), [(7, [0, 1]), (1, [0])])
def test_fewer_buyers_than_clusters(sources, days, clusters):
    clusters_df = cluster_customers_by_rfm(
        SourceStar(sources, Calendar(WEEK.start, days))
    )
    assert sorted(row.cluster for row in clusters_df.collect()) == clusters


@pytest.mark.parametrize(
    ("scale", "allowed"), [("sf0.001", 1.3), ("sf0.01", 1.3), ("sf0.1", 0.9)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, data_dir, scale, allowed
):
    forecast_pdf = jobs.forecast_daily_kpis(spark, str(data_dir / scale)).toPandas()
    assert set(forecast_pdf.metric) == {"net_revenue", "completed_orders"}
    for metric, daily_pdf in forecast_pdf.sort_values("kpi_date").groupby("metric"):
        sql = f"SELECT millionths / 1e6 FROM metric_days WHERE metric = '{metric}' ORDER BY dated"
        history = np.array(query_duckdb(data_dir / scale, sql))[:, 0]
        assert list(daily_pdf.kpi_date) == [
            CUTOFF + timedelta(days=n) for n in range(1, 29)
        ]
        assert np.allclose(daily_pdf.actual, history[-28:]) and np.allclose(
            daily_pdf.baseline, history[-56:-28].mean()
        )
        errors = {
            name: (daily_pdf[name] - daily_pdf.actual).abs().sum()
            for name in ("forecast", "baseline")
        }
        assert (daily_pdf.forecast >= 0).all() and errors[
            "forecast"
        ] <= allowed * errors["baseline"]


def test_forecast_ignores_orders_after_cutoff(spark, data_dir):
    sources = Sources.from_folder(spark, str(data_dir / "sf0.001"))
    with_future_df, without_future_df = (
        forecast_kpis(
            SourceStar(inputs, DEFAULT_CALENDAR), [KPIS["net_revenue"]], CUTOFF
        )
        for inputs in (
            sources,
            sources.replace({ORDERS: sources.as_of(CUTOFF)[ORDERS]}),
        )
    )
    assert np.allclose(
        *(collect_sorted(df, "forecast") for df in (with_future_df, without_future_df))
    )


def test_forecast_horizon_can_extend_past_short_calendar(star):
    forecast_df = forecast_kpis(star, [KPIS["net_revenue"]], WEEK.end, horizon=7)
    rows = forecast_df.orderBy("kpi_date").collect()
    assert [row.actual for row in rows] == [None] * 7
    assert np.allclose([row.forecast for row in rows], [38, 0, 0, 57, 0, 70, 0])


def test_return_scores_meet_holdout_auc_and_calibration_thresholds(spark, data_dir):
    scored_pdf = jobs.predict_order_returns(spark, str(data_dir / "sf0.1")).toPandas()
    n_pos = scored_pdf.returned.sum()
    n_neg = (~scored_pdf.returned).sum()
    u_statistic = (
        scored_pdf.return_score.rank()[scored_pdf.returned].sum()
        - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) >= 0.64
    assert 0.75 <= scored_pdf.return_score.mean() / scored_pdf.returned.mean() <= 1.25


def test_all_edge_case_orders_are_scored_without_label_leakage(spark, odd_dir):
    scored = collect_sorted(jobs.predict_order_returns(spark, odd_dir))
    sql = """SELECT order_id, order_status = 'returned'
        FROM shop_orders JOIN customers USING (customer_id)
        WHERE order_status IN ('completed', 'returned')
            AND order_date BETWEEN '2026-03-01' AND '2026-06-18'"""
    assert [row[:2] for row in scored] == sorted(query_duckdb(odd_dir, sql))
    assert all(0 <= row[2] <= 1 for row in scored)

    sources = Sources.from_folder(spark, odd_dir)
    training_range = DateRange(DEFAULT_CALENDAR.start, date(2026, 2, 28))
    scoring_range = DateRange(date(2026, 3, 1), DEFAULT_CALENDAR.end)
    status = F.col("order_status")
    is_completed_in_range = scoring_range.holds("order_date") & (status == "completed")
    flipped_status = F.when(is_completed_in_range, "returned").otherwise(status)
    relabeled_sources = sources.replace(
        {ORDERS: sources[ORDERS].withColumn("order_status", flipped_status)}
    )
    rescored = collect_sorted(
        predict_return_scores(relabeled_sources, training_range, scoring_range)
    )
    assert np.allclose(
        [row[2] for row in scored], [row[2] for row in rescored], atol=1e-4
    )


def test_scores_fall_back_to_smoothed_prior_without_past_returns(sources):
    january = DateRange(day("01-01"), day("01-31"))
    february = DateRange(day("02-01"), day("02-28"))
    assert (
        collect_sorted(
            predict_return_scores(sources, january, february), "return_score"
        )
        == [(1 / 3,)] * 5
    )
