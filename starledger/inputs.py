"""What a ready-made job runs on: source tables under a calendar, a published warehouse, or both."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starledger.periods import DEFAULT_CALENDAR, Calendar
from starledger.plans.source_star import SourceStar
from starledger.plans.star import Star
from starledger.sources.tables import Sources
from starledger.warehouse.reader import NotLoadedError, Warehouse


@dataclass(frozen=True)
class JobInputs:
    """Input locations and calendar for a job.

    If ``warehouse_dir`` is set, read-only jobs use that warehouse and its calendar. Jobs that load
    or update always start from ``source_dir`` and write to scratch space.
    """

    source_dir: str | None = None
    calendar: Calendar = DEFAULT_CALENDAR
    warehouse_dir: str | None = None


# A plain string is a directory of Parquet source tables, read with the default calendar.
Inputs = JobInputs | str


def get_calendar(inputs: Inputs) -> Calendar:
    """Return the calendar used to read the sources."""
    return _normalize_inputs(inputs).calendar


def load_sources(spark: SparkSession, inputs: Inputs) -> Sources:
    source_dir = _normalize_inputs(inputs).source_dir
    if source_dir is None:
        raise ValueError("This job reads source tables, so it needs their folder.")
    return Sources.from_folder(spark, source_dir)


def build_source_star(spark: SparkSession, inputs: Inputs) -> SourceStar:
    return SourceStar(load_sources(spark, inputs), get_calendar(inputs))


def load_published_warehouse(spark: SparkSession, inputs: Inputs) -> Warehouse | None:
    warehouse_dir = _normalize_inputs(inputs).warehouse_dir
    if warehouse_dir is None:
        return None
    warehouse = Warehouse.open(spark, warehouse_dir)
    if warehouse.release.version == 0:
        raise NotLoadedError(f"No warehouse has been loaded into {warehouse_dir}.")
    return warehouse


def load_star(spark: SparkSession, inputs: Inputs) -> Star:
    return load_published_warehouse(spark, inputs) or build_source_star(spark, inputs)


def _normalize_inputs(inputs: Inputs) -> JobInputs:
    return inputs if isinstance(inputs, JobInputs) else JobInputs(str(inputs))
