"""Tests for standard reports via natural-language questions, the summary and KPI time series."""

import pytest

from starledger import Calendar, SourceStar, ask
from starledger.plans.kpis import KPIS
from starledger.reports import standard
from starledger.reports.jobs import ask_question
from starledger.reports.questions import (
    EXAMPLE_QUESTIONS,
    HELP_MESSAGE,
    NO_DATA_MESSAGE,
    build_answer_table,
    match_question,
)
from starledger.reports.summary import kpi_series, summary, trailing_trends
from tests.small_shop import WEEK, day
from tests.support import assert_matches_sql, collect_rows, collect_sorted


@pytest.mark.parametrize(
    ("question", "report"),
    [
        ("  Show WEEK   vs\tweek revenue", standard.week_over_week()),
        ("week over week revenue, please", standard.week_over_week()),
        ("Best  Selling Products", standard.best_sellers(10, 30)),
        ("best selling products top 3", standard.best_sellers(3, 30)),
        ("best selling products top 5 last 14 days", standard.best_sellers(5, 14)),
        ("In the last 7 days, what was net revenue?", standard.recent_revenue()),
        ("daily net revenue for the last 7 days", standard.recent_revenue()),
        ("Yesterday's payments by method", standard.payments_yesterday()),
        ("tickets by type\nyesterday", standard.tickets_yesterday()),
        (
            "Show daily open ticket count for the last 21 days",
            standard.daily_trend("open_ticket_count", 21),
        ),
        ("daily weather for the last 3 days", None),
        ("payments by method", None),
        ("", None),
    ],
)
def test_question_matching_ignores_case_and_whitespace(question, report):
    assert match_question(question) == report


@pytest.mark.parametrize(
    ("question", "lines"),
    [
        ("net revenue in the last 7 days", ["net_revenue=165.00"]),
        ("best selling products top 1", ["product_name=kettle, items_sold=5.00"]),
        (
            "payments by method yesterday",
            [
                "payment_method_name=card, payments_collected=30.00",
                "payment_method_name=wallet, payments_collected=40.00",
            ],
        ),
        (
            "daily refund amount for the last 2 days",
            ["kpi_date=2025-02-03, value=0.00", "kpi_date=2025-02-04, value=20.00"],
        ),
        ("best selling products last 1 days", [NO_DATA_MESSAGE]),
        ("best selling products top 0", [NO_DATA_MESSAGE]),
        ("what is the weather like", [HELP_MESSAGE]),
    ],
)
def test_ask_returns_rows_no_data_message_or_help(warehouse, question, lines):
    assert list(ask(warehouse, question).lines()) == lines


def test_week_over_week_returns_no_data_for_single_week(sources):
    three_day_star = SourceStar(sources, Calendar(WEEK.start, 3))
    assert list(ask(three_day_star, "week vs week revenue").lines()) == [
        NO_DATA_MESSAGE
    ]


@pytest.mark.parametrize(
    ("question", "job"),
    [
        ("Week  vs week revenue", "report_week_over_week"),
        ("Best selling  products", "report_best_sellers"),
        ("Net revenue in the  last 7 days", "report_revenue_7d"),
        ("Payments by method  yesterday", "report_payments_yesterday"),
        ("Tickets by  type yesterday", "report_tickets_yesterday"),
    ],
)
def test_ask_on_published_warehouse_matches_report_sql(
    odd_warehouse, odd_dir, question, job
):
    assert_matches_sql(ask(odd_warehouse, question).rows, job, odd_dir)


def test_ask_question_job_returns_all_answer_lines(spark, odd_dir, odd_warehouse):
    expected = [
        (question, line_number, line)
        for question in (*EXAMPLE_QUESTIONS, "help")
        for line_number, line in enumerate(ask(odd_warehouse, question).lines(), 1)
    ]
    assert collect_sorted(
        ask_question(spark, odd_dir), "question", "line", "answer"
    ) == sorted(expected)


def test_answer_table_distinguishes_outcomes(warehouse):
    questions = [
        "a riddle",
        "best selling products last 1 days",
        "best selling products top 1",
    ]
    answers_df = build_answer_table(warehouse, questions)
    assert collect_sorted(answers_df, "question", "outcome") == list(
        zip(questions, ["help", "no_data", "rows"])
    )


def test_summary_lists_sources_then_latest_periods(star, sources):
    rows = collect_rows(summary(star, sources))
    assert [row[0] for row in rows] == ["source"] * 6 + ["day"] * 11 + ["week"] * 3 + [
        "month"
    ] * 3
    assert rows[0] == ("source", "customers", None, None, 3)
    assert ("day", "refund_amount", day("02-04"), day("02-04"), 20) in rows
    assert rows[-3] == ("month", "net_revenue", day("02-01"), day("02-04"), 127)


def test_kpi_series_supports_slices_and_last_n_periods(star):
    series_df = kpi_series(star, "month", [KPIS["revenue_by_country"]], last=1)
    assert collect_sorted(series_df, "label", "periods_ago", "value") == [
        ("DE", 0, 97),
        ("US", 0, 30),
    ]


def test_trailing_average_is_ratio_of_window_totals(star):
    trend_df = trailing_trends(star, [3]).filter("metric = 'avg_order_value'")
    assert [row[2] for row in collect_sorted(trend_df)] == [
        38,
        38,
        38,
        57,
        57,
        42.33,
        35,
    ]
