"""Daily KPI forecasts using a linear trend with multiplicative weekday seasonality.

All components are estimated with medians, so the forecast is robust to promotions, outages and
the year-end peak. The expensive step is aggregating the facts to daily values. After that, each
metric has one row per calendar day, and all metrics are fitted together in a few aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.dates import date_literal
from starledger.plans.kpis import Kpi
from starledger.plans.star import Star
from starledger.storage.scratch import materialize

BASELINE_DAYS = 28
LEVEL_WEEKS = 8
TREND_LAG_WEEKS = 13


def forecast_kpis(
    star: Star, kpis: Sequence[Kpi], cutoff: date, horizon: int = 28
) -> DataFrame:
    """Forecast each KPI for the ``horizon`` days after ``cutoff``.

    Returns ``metric, kpi_date, actual, baseline, forecast``. Only days up to and including
    ``cutoff`` are used for training. ``actual`` is null beyond the end of the calendar.
    ``baseline`` is a naive benchmark: the mean of the last ``BASELINE_DAYS`` training days.
    """
    if not star.calendar.start <= cutoff <= star.calendar.end:
        raise ValueError(f"The cutoff {cutoff} lies outside the calendar.")
    daily_actuals = materialize(
        star.kpis("day", kpis).select(
            F.col("kpi_name").alias("metric"),
            F.col("period_start").alias("kpi_date"),
            F.col("value").cast("double").alias("actual"),
        )
    )
    # Day offsets count forward from the cutoff; week indexes count backward from it.
    day_offset = F.datediff("kpi_date", date_literal(cutoff))
    history = daily_actuals.filter(day_offset <= 0).withColumns(
        {
            "time": day_offset,
            "week": F.floor(-day_offset / 7),
            "weekday": F.weekday("kpi_date"),
        }
    )
    baselines = (
        history.filter(F.col("time") > -BASELINE_DAYS)
        .groupBy("metric")
        .agg(F.avg("actual").alias("baseline"))
    )

    forecast_dates = F.sequence(
        *(date_literal(cutoff + timedelta(days=n)) for n in (1, horizon))
    )
    prediction = (F.col("level") + F.col("slope") * day_offset) * F.coalesce(
        "factor", F.lit(1.0)
    )
    return (
        baselines.join(_estimate_trends(history), "metric")
        .withColumn("kpi_date", F.explode(forecast_dates))
        .withColumn("weekday", F.weekday("kpi_date"))
        .join(_estimate_weekday_factors(history), ["metric", "weekday"], "left")
        .join(daily_actuals, ["metric", "kpi_date"], "left")
        .withColumn("forecast", F.greatest(prediction, F.lit(0.0)))
        .select("metric", "kpi_date", "actual", "baseline", "forecast")
    )


def _estimate_trends(history: DataFrame) -> DataFrame:
    """Estimate a linear trend per metric, returning ``metric, slope, level``.

    ``slope`` is the median daily growth. ``level`` is the median of recent weekly means
    extrapolated to the cutoff.
    """
    weekly_means = history.groupBy("metric", "week").agg(
        F.avg("actual").alias("mean"), F.avg("time").alias("time")
    )
    metric_window = Window.partitionBy("metric")
    lagged_mean = F.lead("mean", TREND_LAG_WEEKS).over(metric_window.orderBy("week"))
    return (
        weekly_means.withColumn(
            "growth", (F.col("mean") - lagged_mean) / (7 * TREND_LAG_WEEKS)
        )
        .withColumn(
            "slope", F.coalesce(F.median("growth").over(metric_window), F.lit(0.0))
        )
        .filter(F.col("week") < LEVEL_WEEKS)
        .groupBy("metric", "slope")
        .agg(F.median(F.col("mean") - F.col("slope") * F.col("time")).alias("level"))
    )


def _estimate_weekday_factors(history: DataFrame) -> DataFrame:
    """Return ``metric, weekday, factor``: each weekday's median ratio to its weekly mean."""
    week_mean = F.avg("actual").over(Window.partitionBy("metric", "week"))
    return (
        history.withColumn("share", F.when(week_mean > 0, F.col("actual") / week_mean))
        .groupBy("metric", "weekday")
        .agg(F.median("share").alias("factor"))
    )
