"""Match natural-language questions to standard reports and format the answers."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import CENTS_DECIMAL
from starledger.metrics.model import DEFAULT_MODEL, SemanticModel
from starledger.metrics.query import MetricQuery, MetricQueryError
from starledger.operators.frames import (
    first_matching_condition,
    create_local_table,
    prepend_literal_columns,
    union_all,
)
from starledger.operators.numbering import add_row_numbers
from starledger.plans.star import Star
from starledger.reports import standard

# (regex, report builder) pairs, tried in order. Named groups become the report's parameters.
QUESTION_PATTERNS = (
    (r"week (vs|over) week revenue", standard.week_over_week),
    (
        r"best selling products( top (?P<count>\d+))?( last (?P<days>\d+) days)?",
        standard.best_sellers,
    ),
    (r"^(?=.*net revenue)(?=.*last 7 days)", standard.recent_revenue),
    (r"^(?=.*payments by method)(?=.*yesterday)", standard.payments_yesterday),
    (r"^(?=.*tickets by type)(?=.*yesterday)", standard.tickets_yesterday),
    (r"daily (?P<metric>[\w ]+) for the last (?P<days>\d+) days", standard.daily_trend),
)

EXAMPLE_QUESTIONS = (
    "week vs week revenue",
    "best selling products top 10 last 30 days",
    "net revenue in the last 7 days",
    "payments by method yesterday",
    "tickets by type yesterday",
    "daily new customers for the last 14 days",
)
HELP_MESSAGE = (
    "Question not recognized. These are understood: "
    + "; ".join(EXAMPLE_QUESTIONS)
    + "."
)
NO_DATA_MESSAGE = "No data found."


def match_question(
    question: str, model: SemanticModel = DEFAULT_MODEL
) -> MetricQuery | None:
    """Return the report matching ``question``, or ``None``. Ignores case and extra whitespace."""
    normalized = re.sub(r"\s+", " ", question.strip().lower())
    for pattern, build_query in QUESTION_PATTERNS:
        if match := re.search(pattern, normalized):
            params = match.groupdict()
            query = build_query(
                **{
                    name: _parse_parameter(name, params[name])
                    for name in params
                    if params[name]
                }
            )
            return query if query.metric in model.metrics else None
    return None


def _parse_parameter(name: str, text: str) -> str | int:
    return text.replace(" ", "_") if name == "metric" else int(text)


@dataclass(frozen=True)
class Answer:
    """A report's lazy ``rows``, if any, and a fallback message for a missing or empty result."""

    rows: DataFrame | None
    otherwise: str

    def lines(self) -> Iterator[str]:
        """Yield a ``column=value`` line per row, or the fallback message if there are no rows.

        Rows are fetched one partition at a time.
        """
        rows = (
            iter(())
            if self.rows is None
            else format_rows_as_text(self.rows).toLocalIterator()
        )
        first = next(rows, None)
        yield self.otherwise if first is None else first.answer
        yield from (row.answer for row in rows)


def ask(star: Star, question: str, model: SemanticModel = DEFAULT_MODEL) -> Answer:
    """Answer a question with a report's rows, a no-data message or the help message."""
    report = match_question(question, model)
    if report is None:
        return Answer(None, HELP_MESSAGE)
    try:
        return Answer(standard.run_report(star, report, model), NO_DATA_MESSAGE)
    except MetricQueryError:
        # The question matched but selects no data: top 0, last 0 days, a week before the calendar.
        return Answer(None, NO_DATA_MESSAGE)


def build_answer_table(
    star: Star, questions: Sequence[str], model: SemanticModel = DEFAULT_MODEL
) -> DataFrame:
    """Return ``question, outcome, line, answer`` with the numbered text lines of each answer.

    The outcome is ``rows``, ``no_data`` or ``help``.
    """
    answers = {question: ask(star, question, model) for question in questions}
    fallback_messages = [
        (question, answer.otherwise) for question, answer in answers.items()
    ]
    row_order = F.monotonically_increasing_id()
    report_dfs = (
        prepend_literal_columns(
            format_rows_as_text(answer.rows), question=question
        ).withColumn("order", row_order)
        for question, answer in answers.items()
        if answer.rows is not None
    )
    empty_df = create_local_table(
        star.spark, [], "question string, answer string, order bigint"
    )
    answers_df = create_local_table(
        star.spark, fallback_messages, "question string, message string"
    ).join(union_all([empty_df, *report_dfs]), "question", "left")
    outcome = first_matching_condition(
        {"rows": F.col("answer").isNotNull(), "help": F.col("message") == HELP_MESSAGE}
    )
    return add_row_numbers(answers_df, {"line": ["order"]}, within="question").select(
        "question",
        outcome.otherwise("no_data").alias("outcome"),
        "line",
        F.coalesce("answer", "message").alias("answer"),
    )


def format_rows_as_text(df: DataFrame) -> DataFrame:
    """Format each row as a ``column=value, ...`` string in the ``answer`` column."""
    pairs = (
        F.concat(
            F.lit(f"{name}="), F.coalesce(_format_column(name, dtype), F.lit("null"))
        )
        for name, dtype in df.dtypes
    )
    return df.select(F.concat_ws(", ", *pairs).alias("answer"))


def _format_column(name: str, dtype: str) -> Column:
    column = F.col(name).cast(CENTS_DECIMAL) if dtype == "double" else F.col(name)
    return column.cast("string")
