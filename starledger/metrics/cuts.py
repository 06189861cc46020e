"""Pre-aggregate a table in one scan for all the queries against it.

A grouping set, identified by the ``cut`` column, is a filter, a set of dimensions and an optional
distinct-count column. Its days are grouped into date buckets (``stretch``), the longest runs of
days that no query needs to split. Each row is aggregated once per grouping set, so the cost is
bounded by the model, regardless of the number of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import coalesce_zero
from starledger.metrics.model import SemanticModel
from starledger.operators.distinct import flag_first_occurrence, bitmap_position
from starledger.operators.frames import (
    case_when,
    create_local_table,
    map_values,
    sum_by,
)
from starledger.periods import DateRange
from starledger.plans.layout import FACT_SALES, ORDER_COLUMNS, RowTable
from starledger.plans.measures import Measure
from starledger.plans.star import Star

_DAY = timedelta(days=1)


@dataclass
class GroupingSet:
    """Metrics sharing a filter and distinct column, grouped by ``dimensions`` over ``days``."""

    dimensions: tuple[str, ...]
    metrics: set[str] = field(default_factory=set)
    days: set[date] = field(default_factory=set)
    boundaries: set[date] = field(default_factory=set)

    def require(
        self, metric: str, first_day: date, last_day: date, dated: bool
    ) -> None:
        days = [first_day + n * _DAY for n in range((last_day - first_day).days + 1)]
        self.metrics.add(metric)
        self.days.update(days)
        self.boundaries.update([*(days if dated else [first_day]), last_day + _DAY])

    def stretches(self) -> Iterator[tuple[date, date]]:
        """Yield each day paired with the first day of its date bucket."""
        bucket_start = None
        for day in sorted(self.days):
            bucket_start = day if day in self.boundaries else bucket_start
            yield day, bucket_start


class GroupingSetTotals:
    """Aggregates one table over several grouping sets, indexed from 0.

    ``slots`` maps each dimension to the column that holds its labels.
    """

    def __init__(
        self,
        table: RowTable,
        grouping_sets: Sequence[GroupingSet],
        model: SemanticModel,
    ) -> None:
        self.table = table
        self.cuts = grouping_sets
        self.model = model
        metrics = sorted({metric for gs in grouping_sets for metric in gs.metrics})
        dimensions = sorted(
            {dimension for gs in grouping_sets for dimension in gs.dimensions}
        )
        self.measures = {metric: model.metrics[metric].measure for metric in metrics}
        self.slots = {dimension: f"label_{i}" for i, dimension in enumerate(dimensions)}
        self._amounts = {metric: f"amount_{i}" for i, metric in enumerate(metrics)}
        self._weights = {metric: f"weight_{i}" for i, metric in enumerate(metrics)}
        self._sums = [*self._amounts.values(), *self._weights.values()]
        self._recurring = {
            name for name, m in self.measures.items() if _can_recur_across_days(m)
        }

    def per_stretch(self, star: Star) -> DataFrame:
        """Aggregate by ``cut``, labels and date bucket start (``full_date``) in one scan."""
        df = self._rows_per_cut(star)
        labels = [
            F.when(self._in_cut(lambda gs: name in gs.dimensions), F.col(label)).alias(
                alias
            )
            for (name, alias), label in zip(
                self.slots.items(), self.model.labels(self.slots)
            )
        ]
        sums = [
            F.sum(F.when(self._serves({name}), expr)).alias(columns[name])
            for name, measure in self.measures.items()
            for expr, columns in (
                (measure.amount, self._amounts),
                (measure.weight, self._weights),
            )
        ]
        group_keys = ["cut", F.col("stretch").alias("full_date"), *labels]
        if "member" not in df.columns:
            distinct_count = F.sum("sighted") if "sighted" in df.columns else F.lit(0)
            return df.groupBy(*group_keys).agg(*sums, distinct_count.alias("members"))

        # Count distinct values tied to one day now. Keep the rest as bitmaps so that they can be
        # deduplicated across date buckets.
        word_index, bit_mask = bitmap_position(df, "member")
        bitmaps_df = df.groupBy(*group_keys, word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits"), *sums
        )
        can_recur = self._serves(self._recurring)
        recurring_word = F.when(can_recur, F.col("word")).alias("word")
        return bitmaps_df.groupBy(
            "cut", "full_date", *self.slots.values(), recurring_word
        ).agg(
            F.bit_or(F.when(can_recur, F.col("bits"))).alias("bits"),
            F.sum(F.when(~can_recur, F.bit_count("bits"))).alias("members"),
            *(F.sum(name).alias(name) for name in self._sums),
        )

    def added_up(self, totals_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Merge date bucket totals into one row per combination of ``group_keys`` and labels."""
        group_keys = [*group_keys, *self.slots.values()]
        sums = {name: name for name in (*self._sums, "members")}
        if self._recurring:
            agg_exprs = (F.sum(name).alias(name) for name in sums)
            totals_df = totals_df.groupBy(*group_keys, "word").agg(
                F.bit_or("bits").alias("bits"), *agg_exprs
            )
            sums["members"] = coalesce_zero("members") + coalesce_zero(
                F.bit_count("bits")
            )
        return sum_by(totals_df, group_keys, sums)

    def value(self) -> Column:
        """Return an expression that computes each row's ``metric`` from its totals."""
        values = {
            name: measure.value(
                F.col(self._amounts[name]),
                coalesce_zero("members") + coalesce_zero(self._weights[name]),
            )
            for name, measure in self.measures.items()
        }
        return map_values("metric", values)

    def _rows_per_cut(self, star: Star) -> DataFrame:
        """Replicate each row for every grouping set whose dates and filter it matches."""
        bucket_rows = [
            (i, *pair) for i, gs in enumerate(self.cuts) for pair in gs.stretches()
        ]
        date_range = DateRange(
            min(day for _, day, _ in bucket_rows), max(day for _, day, _ in bucket_rows)
        )
        measure_columns = (
            column for measure in self.measures.values() for column in measure.columns
        )
        columns = ["full_date", *self.model.labels(self.slots), *measure_columns]
        buckets_df = create_local_table(
            star.spark, bucket_rows, "cut int, full_date date, stretch date"
        )
        df = star.select(self.table, *columns, days=date_range)
        distinct_columns = {
            n: m.distinct_column for n, m in self.measures.items() if m.distinct_column
        }
        counts_only_orders = self.table is FACT_SALES and set(
            distinct_columns.values()
        ) == {"order_id"}
        if (
            use_first_line_flags := counts_only_orders
            and date_range == star.calendar.span
            and star.gathers_orders()
        ):
            df, first_line_flag = self._with_first_lines(df)
        filters = (
            (self._serves({name}), m.qualifies) for name, m in self.measures.items()
        )
        df = df.join(F.broadcast(buckets_df), "full_date").filter(case_when(filters))

        if use_first_line_flags:
            return df.withColumn("sighted", first_line_flag)
        if not distinct_columns:
            return df
        data_types = {
            df.schema[column].dataType for column in distinct_columns.values()
        }
        common_type = data_types.pop() if len(data_types) == 1 else "string"
        cases = (
            (self._serves({name}), F.col(c).cast(common_type))
            for name, c in distinct_columns.items()
        )
        return df.withColumn("member", case_when(cases))

    def _with_first_lines(self, lines_df: DataFrame) -> tuple[DataFrame, Column]:
        """Add first-occurrence flags to order lines for counting distinct orders.

        Also returns an expression that is 1 on one line per order in each group of a grouping set.
        """
        flag_names: dict[tuple[str, ...], str] = {}
        cases = []
        for i, grouping_set in enumerate(self.cuts):
            measure = self.measures[min(grouping_set.metrics)]
            if measure.distinct_column:
                used_columns = {
                    *self.model.labels(grouping_set.dimensions),
                    *dict(measure.filters),
                }
                name = flag_names.setdefault(
                    tuple(sorted(used_columns - ORDER_COLUMNS)), f"first_{i}"
                )
                cases.append((F.col("cut") == i, F.col(name)))
        flags = {
            name: flag_first_occurrence("order_id", *line_columns)
            for line_columns, name in flag_names.items()
        }
        return lines_df.withColumns(flags), case_when(cases)

    def _serves(self, metrics: set[str]) -> Column:
        return self._in_cut(lambda gs: bool(gs.metrics & metrics))

    def _in_cut(self, predicate: Callable[[GroupingSet], bool]) -> Column:
        indices = [str(i) for i, gs in enumerate(self.cuts) if predicate(gs)]
        return F.expr(f"cut IN ({', '.join(indices)})" if indices else "false")


def _can_recur_across_days(measure: Measure) -> bool:
    """Check if a measure counts values that can occur on multiple days. An order has one date."""
    single_day_columns = {
        None,
        measure.table.id,
        "order_id" if measure.table is FACT_SALES else None,
    }
    return measure.distinct_column not in single_day_columns
