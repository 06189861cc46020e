"""Semantic model defining the available metrics and their allowed dimensions and grains.

Callers can override it with a TOML, JSON or YAML file; see ``custom_metrics.toml`` for an example.
"""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from starledger.periods import GRAINS
from starledger.plans.kpis import KPIS, Kpi, find_kpi
from starledger.plans.layout import LABEL_COLUMNS, ROW_TABLES
from starledger.plans.measures import AGGREGATES, MEASURES, Measure


class ModelError(ValueError):
    """Raised when a semantic model is invalid."""


@dataclass(frozen=True)
class Metric:
    """A measure and the dimensions and grains it can be queried by."""

    measure: Measure
    dimensions: tuple[str, ...] = ()
    grains: tuple[str, ...] = GRAINS
    description: str | None = None


@dataclass(frozen=True)
class SemanticModel:
    """Metric definitions by name, and a mapping from each dimension to its label column.

    If ``prefer_rollups`` is set, queries are served from the KPI facts whenever a KPI covers them.
    """

    metrics: Mapping[str, Metric]
    dimensions: Mapping[str, str] = field(default_factory=lambda: dict(LABEL_COLUMNS))
    prefer_rollups: bool = True

    def __post_init__(self) -> None:
        for name, metric in self.metrics.items():
            if error := self._problem(metric):
                raise ModelError(f"Metric '{name}' {error}.")

    def _problem(self, metric: Metric) -> str | None:
        measure = metric.measure
        if measure.aggregate not in AGGREGATES:
            return f"has the aggregate '{measure.aggregate}'; use one of {', '.join(AGGREGATES)}"
        if measure.aggregate != "count" and not measure.column:
            return "needs a column to aggregate"
        if measure.per and measure.aggregate != "mean":
            return "has 'per', which only a mean can have"
        if unknown := set(metric.grains) - set(GRAINS):
            return f"has unknown grains: {', '.join(sorted(unknown))}"
        if unknown := set(metric.dimensions) - set(self.dimensions):
            return f"has unknown dimensions: {', '.join(sorted(unknown))}"
        required_columns = {*measure.columns, *self.labels(metric.dimensions)}
        if unknown := required_columns - measure.table.selectable:
            return f"needs columns that {measure.table.name} lacks: {', '.join(sorted(unknown))}"
        return None

    def labels(self, dimensions: Sequence[str]) -> list[str]:
        return [self.dimensions[dimension] for dimension in dimensions]

    def stored_kpi(self, metric: str, dimensions: Sequence[str] = ()) -> Kpi | None:
        """Return the precomputed KPI for ``metric`` grouped by ``dimensions``, if one exists.

        KPIs are matched by definition rather than by name, so a metric that a caller has
        redefined is never served from a rollup with a different definition.
        """
        return find_kpi(self.metrics[metric].measure, self.labels(dimensions))

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> SemanticModel:
        _check_keys(
            "The model",
            config,
            {"metrics", "dimensions", "prefer_rollups", "extends_default"},
        )
        inherited_metrics = (
            DEFAULT_MODEL.metrics if config.get("extends_default") else {}
        )
        custom_metrics = {
            name: _parse_metric(name, entry)
            for name, entry in config.get("metrics", {}).items()
        }
        return cls(
            {**inherited_metrics, **custom_metrics},
            {**LABEL_COLUMNS, **config.get("dimensions", {})},
            config.get("prefer_rollups", True),
        )

    @classmethod
    def load(cls, path: str | Path) -> SemanticModel:
        """Load a model from a ``.toml``, ``.json`` or ``.yaml`` file. YAML requires PyYAML."""
        file = Path(path) if isinstance(path, str) else path
        readers = {
            "toml": tomllib.loads,
            "json": json.loads,
            "yaml": _read_yaml,
            "yml": _read_yaml,
        }
        suffix = file.name.rpartition(".")[2].lower()
        if suffix not in readers:
            raise ModelError(f"{file.name} is not a TOML, JSON or YAML file.")
        return cls.from_dict(readers[suffix](file.read_text(encoding="utf-8")))


def _read_yaml(text: str) -> Mapping[str, Any]:
    try:
        import yaml
    except ImportError as error:
        raise ModelError(
            "Reading a YAML model needs PyYAML; TOML and JSON need nothing."
        ) from error
    return yaml.safe_load(text)


def _check_keys(
    context: str, config: Mapping[str, Any], allowed_keys: set[str]
) -> None:
    if unknown := set(config) - allowed_keys:
        raise ModelError(f"{context} has unknown keys: {', '.join(sorted(unknown))}.")


def _parse_metric(name: str, config: Mapping[str, Any]) -> Metric:
    allowed_keys = {
        "table",
        "aggregate",
        "column",
        "per",
        "filters",
        "dimensions",
        "grains",
        "description",
    }
    _check_keys(f"Metric '{name}'", config, allowed_keys)
    if config.get("table") not in ROW_TABLES:
        raise ModelError(
            f"Metric '{name}' needs one of these tables: {', '.join(ROW_TABLES)}."
        )
    measure = Measure(
        ROW_TABLES[config["table"]],
        config.get("aggregate"),
        config.get("column"),
        tuple(sorted(config.get("filters", {}).items())),
        config.get("per"),
    )
    dimensions = tuple(config.get("dimensions", ()))
    grains = tuple(config.get("grains", GRAINS))
    return Metric(measure, dimensions, grains, config.get("description"))


# Dimensions that each built-in metric can be grouped by.
_SALES_DIMENSIONS = ("country", "segment", "category", "brand", "product", "channel")
_SUPPORT_DIMENSIONS = ("country", "segment", "ticket_type", "priority")
_ALLOWED_DIMENSIONS = {
    "new_customers": (),
    "new_products": ("category", "brand"),
    "gross_revenue": _SALES_DIMENSIONS,
    "net_revenue": _SALES_DIMENSIONS,
    "items_sold": _SALES_DIMENSIONS,
    "completed_orders": _SALES_DIMENSIONS,
    "avg_order_value": (),
    "payments_collected": ("payment_method",),
    "refund_amount": ("payment_method",),
    "ticket_count": _SUPPORT_DIMENSIONS,
    "open_ticket_count": _SUPPORT_DIMENSIONS,
}

DEFAULT_MODEL = SemanticModel(
    {
        name: Metric(
            measure, _ALLOWED_DIMENSIONS[name], description=KPIS[name].description
        )
        for name, measure in MEASURES.items()
    }
)
