"""A commerce star schema, KPI rollups and a metric layer on Apache Spark."""

from starledger.inputs import JobInputs
from starledger.metrics.batch import answer_requests, run_metric_queries
from starledger.metrics.model import DEFAULT_MODEL, ModelError, SemanticModel
from starledger.metrics.query import MetricQuery, MetricQueryError, run_metric_query
from starledger.periods import Calendar, DateRange
from starledger.plans.source_star import SourceStar
from starledger.plans.star import Star
from starledger.quality.constraints import InvalidSourceError
from starledger.reports.questions import ask
from starledger.session import build_session
from starledger.sources.tables import Sources
from starledger.warehouse.load import WarehouseLoad, load_warehouse
from starledger.warehouse.reader import NotLoadedError, Warehouse
from starledger.warehouse.updates import extend_calendar, load_exports, merge_feeds
from starledger.warehouse.views import create_views

__all__ = [
    "DEFAULT_MODEL",
    "Calendar",
    "DateRange",
    "InvalidSourceError",
    "JobInputs",
    "MetricQuery",
    "MetricQueryError",
    "ModelError",
    "NotLoadedError",
    "SemanticModel",
    "SourceStar",
    "Sources",
    "Star",
    "Warehouse",
    "WarehouseLoad",
    "answer_requests",
    "ask",
    "build_session",
    "create_views",
    "extend_calendar",
    "load_exports",
    "load_warehouse",
    "merge_feeds",
    "run_metric_queries",
    "run_metric_query",
]
