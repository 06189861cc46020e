"""Tests for user-defined semantic models."""

import json

import pytest

from starledger import (
    MetricQuery,
    MetricQueryError,
    ModelError,
    SemanticModel,
    run_metric_queries,
    run_metric_query,
)
from starledger.metrics.requests import validate_requests
from starledger.operators.frames import create_local_table
from starledger.sources.schemas import METRIC_REQUESTS
from tests.small_shop import day
from tests.support import collect_rows, collect_sorted

LINES = {"table": "fact_order_items"}
MODEL_CONFIG = {
    "extends_default": True,
    "dimensions": {"standing": "customer_status"},
    "metrics": {
        "lines": {
            **LINES,
            "aggregate": "count",
            "dimensions": ["standing"],
            "grains": ["day", "week"],
        },
        "names": {**LINES, "aggregate": "count_distinct", "column": "product_name"},
        "shoppers": {**LINES, "aggregate": "count_distinct", "column": "customer_id"},
        "mean_units": {**LINES, "aggregate": "mean", "column": "quantity"},
        "net_revenue": {
            **LINES,
            "aggregate": "sum",
            "column": "net_revenue",
            "filters": {"channel_name": "web", "country_code": "US"},
        },
    },
}
MODEL = SemanticModel.from_dict(MODEL_CONFIG)
EXPECTED = {
    "lines": 7,
    "mean_units": 1.71,
    "names": 2,
    "net_revenue": 78,
    "shoppers": 2,
    "ticket_count": 3,
}


def test_custom_metrics_run_from_config_and_overrides_bypass_kpi_facts(star):
    queries = [MetricQuery(metric, aggregate_over_time=True) for metric in EXPECTED]
    single_results = {
        query.metric: run_metric_query(star, query, MODEL).first().value
        for query in queries
    }
    assert single_results == EXPECTED
    batch_df = run_metric_queries(star, [({}, query) for query in queries], MODEL)
    assert dict(collect_sorted(batch_df, "metric", "value")) == EXPECTED


def test_custom_metrics_support_custom_dimensions_and_period_comparison(star):
    grouped_query = MetricQuery(
        "lines", dimensions=("standing",), aggregate_over_time=True
    )
    assert collect_rows(run_metric_query(star, grouped_query, MODEL)) == [
        ("active", 5),
        ("inactive", 2),
    ]
    comparison_query = MetricQuery("lines", compare_to="previous_period")
    assert collect_rows(run_metric_query(star, comparison_query, MODEL)) == [
        (day("02-04"), day("02-03"), 0, 3, -3, -100)
    ]
    batch_df = run_metric_queries(star, [({}, comparison_query)], MODEL)
    assert collect_sorted(batch_df, "source", "value", "previous_value") == [
        ("facts", 0, 3)
    ]


def test_validation_uses_model_rules(spark):
    with pytest.raises(MetricQueryError, match="grain"):
        MetricQuery("lines", "month").check(MODEL)
    metric_grains = [
        ("lines", "month"),
        ("lines", None),
        ("net_revenue", None),
        ("items_sold", None),
    ]
    requests_df = create_local_table(
        spark,
        [(n, *pair, *[None] * 8) for n, pair in enumerate(metric_grains)],
        METRIC_REQUESTS.ddl,
    )
    assert collect_sorted(
        validate_requests(requests_df, MODEL), "request_id", "error", "source"
    ) == [
        (0, "grain", None),
        (1, None, "facts"),
        (2, None, "facts"),
        (3, None, "rollup"),
    ]


@pytest.mark.parametrize("suffix", ["json", "yaml"])
def test_loads_model_from_file(tmp_path, suffix):
    dump = json.dumps if suffix == "json" else pytest.importorskip("yaml").safe_dump
    model_path = tmp_path / f"model.{suffix}"
    model_path.write_text(dump(MODEL_CONFIG))
    assert SemanticModel.load(str(model_path)) == MODEL


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ({**LINES, "aggregate": "median", "column": "quantity"}, "aggregate 'median'"),
        ({**LINES, "aggregate": "sum"}, "needs a column"),
        ({**LINES, "aggregate": "sum", "column": "margin"}, "lacks: margin"),
        (
            {**LINES, "aggregate": "count", "dimensions": ["priority"]},
            "lacks: priority_name",
        ),
        (
            {**LINES, "aggregate": "count", "dimensions": ["colour"]},
            "unknown dimensions",
        ),
        ({**LINES, "aggregate": "count", "grains": ["year"]}, "unknown grains"),
        ({**LINES, "aggregate": "count", "per": "order_id"}, "only a mean"),
        ({**LINES, "aggregate": "count", "filter": {}}, "unknown keys: filter"),
        ({"table": "shop_orders", "aggregate": "count"}, "one of these tables"),
    ],
)
def test_rejects_malformed_metric_on_model_load(entry, complaint):
    with pytest.raises(ModelError, match=complaint):
        SemanticModel.from_dict({"metrics": {"broken": entry}})
