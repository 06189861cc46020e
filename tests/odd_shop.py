"""A small synthetic retail dataset covering the edge cases allowed by the source schemas.

Includes sparse IDs across the 64-bit range, duplicate and visually identical labels, half-cent
amounts, tied values, orphaned foreign keys, and dates clustered at the default calendar's bounds.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from starledger.metrics.model import DEFAULT_MODEL
from starledger.periods import DEFAULT_CALENDAR
from starledger.sources.feeds import FEEDS, Feed
from starledger.sources.schemas import (
    CUSTOMERS,
    EXPORT_LINES,
    METRIC_REQUESTS,
    OPERATIONAL_TABLES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TICKETS,
    TableSchema,
)

ROW_COUNTS = {
    CUSTOMERS: 40,
    PRODUCTS: 45,
    ORDERS: 300,
    ORDER_ITEMS: 900,
    PAYMENTS: 400,
    TICKETS: 120,
}

# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
LABELS = [
    "all",
    "All",
    " all",
    "",
    " ",
    "b",
    "B ",
    "\tb",
    "é",
    "é",
    "～",
    "\U0001f6d2",
]
COLUMN_CHOICES = {
    "status": ["active", "inactive", "Inactive"],
    "product_status": ["active", "retired"],
    "order_status": [
        *["completed"] * 6,
        "returned",
        "returned",
        "Completed",
        "completed ",
        "pending",
    ],
    "payment_status": ["paid", "paid", "paid", "refunded", "Paid", "failed"],
    "ticket_status": ["open", "open", "Open", "solved"],
    "product_name": [
        *LABELS,
        "a|b",
        'say "x"',
        "long " * 900,
        *(f"item {n}" for n in range(25)),
    ],
    "quantity": [1, 1, 1, 2, 3, 0, -1, -2, 1_000_000],
    "discount_rate": [
        Decimal(rate) for rate in ("0", "0", "0.5", "0.3333", "1", "1.25", "-0.0001")
    ],
}
AMOUNTS = [
    Decimal(amount)
    for amount in ("0", "0.01", "0.03", "10", "10", "19.99", "-4.05", "99999.99")
]

# Deliberately corrupted field values.
BAD_FIELDS = [
    *(
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "-0",
        "007",
        "1e3",
        "1.",
        ".5",
        "1.5",
        "1.555",
        "9.99999",
        "١",
    ),
    *(
        "9" * 18,
        "9" * 19,
        "10.0",
        "12345678901.00",
        "0000000000000001.5",
        "a|b",
        '"quoted',
    ),
    *(
        "2025-02-30",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2025-1-1",
        "01.02.2025",
    ),
]


class EdgeCaseDataset:
    """Seeded edge-case test data. ``tables`` maps each input schema to its rows."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = {
            table.key: self._ids(size + size // 8) for table, size in ROW_COUNTS.items()
        }
        self.tables: dict[TableSchema, list[tuple]] = {
            table: [
                self._row(table, key, LABELS[:-1]) for key in self.ids[table.key][:size]
            ]
            for table, size in ROW_COUNTS.items()
        }
        self.tables |= {feed: self._feed(feed) for feed in FEEDS}
        self.tables[EXPORT_LINES] = [
            (line_id, *self._export_line()) for line_id in self._ids(900)
        ]
        self.tables[METRIC_REQUESTS] = [
            (request_id, *self._request()) for request_id in self._ids(150)
        ]

    def _ids(self, count: int) -> list[int]:
        ids = {0, -1, 2**63 - 1, -(2**63)}
        while len(ids) < count:
            bits = self.random.choice([7, 18, 40, 62])
            ids.add(self.random.randrange(-(2**bits), 2**bits))
        return self.random.sample(sorted(ids), count)

    def _date(self) -> date:
        start = DEFAULT_CALENDAR.start
        end = DEFAULT_CALENDAR.end
        base_date = self.random.choice(
            [start, date(2025, 3, 31), date(2025, 12, 25), date(2026, 5, 20)]
        )
        return self.random.choices(
            [
                base_date + timedelta(days=self.random.randint(-1, 6)),
                end
                - timedelta(
                    days=self.random.choice([-1, 0, 0, 1, 1, 1, 3, 4, 6, 7, 17, 18])
                ),
                start + timedelta(days=self.random.randrange(DEFAULT_CALENDAR.days)),
                self.random.choice(
                    [date(1, 1, 1), date(1970, 1, 1), date(9999, 12, 31)]
                ),
            ],
            weights=[8, 10, 4, 1],
        )[0]

    def _value(self, table: TableSchema, column: str, labels: list[str]) -> object:
        if column in table.optional and self.random.random() < 0.8:
            return None
        if column in self.ids:
            use_hot_key = self.random.random() < 0.3
            return self.random.choice(
                self.ids[column][:2] if use_hot_key else self.ids[column]
            )
        dtype = table.columns[column]
        if dtype == "date":
            return self._date()
        return self.random.choice(
            COLUMN_CHOICES.get(column) or (labels if dtype == "string" else AMOUNTS)
        )

    def _row(self, table: TableSchema, key: int, labels: list[str]) -> tuple:
        return (
            key,
            *(self._value(table, column, labels) for column in list(table.columns)[1:]),
        )

    def _feed(self, feed: Feed) -> list[tuple]:
        target, rows = feed.target, []
        for change_id in self._ids(40 + ROW_COUNTS[target] // 3):
            row = self._row(
                target, self._value(target, target.key, []), [*LABELS, "unseen"]
            )
            if self.random.random() < 0.15:
                row = self.random.choice(self.tables[target])
            row = [None if self.random.random() < 0.03 else value for value in row]
            changed_at = datetime(2026, 6, self.random.randint(1, 3), tzinfo=UTC)
            rows.append(
                (change_id, changed_at, datetime(2026, 6, 20, tzinfo=UTC), *row)
            )
        rows += self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def _export_line(self) -> tuple[str | None, str | None]:
        table = self.random.choice(OPERATIONAL_TABLES)
        row = self._row(table, self.random.randrange(-5, 80), LABELS)
        fields = ["" if value is None else str(value) for value in row]
        if self.random.random() < 0.6:
            fields[self.random.randrange(len(fields))] = self.random.choice(BAD_FIELDS)
        text = "|".join(fields)
        return (
            self._mostly(table.name, None, table.name.upper(), "orders"),
            self._mostly(text, None, "", text[:9], text + "|", text * 2),
        )

    def _request(self) -> tuple:
        choice = self.random.choice
        metric = choice([*DEFAULT_MODEL.metrics, *["net_revenue"] * 6])
        allowed_dims = DEFAULT_MODEL.metrics[metric].dimensions
        dimensions = (
            self.random.choices(allowed_dims, k=choice([0, 1, 1, 2, 3]))
            if allowed_dims
            else None
        )
        valid_fields = [
            metric,
            choice([None, "day", "day", "week", "month"]),
            dimensions,
            choice([None, None, 1, 4, 30, 2**31 - 1]),
            choice([None, None, 0, 1, 3, 175, 2**31 - 1]),
            choice([None, False, True, True]),
            None,
            choice([None, metric]),
            choice([None, "asc", "desc"]),
            choice([None, None, 1, 7, 2**31 - 1]),
        ]
        if self.random.random() < 0.15:
            valid_fields[2:] = [
                [],
                None,
                None,
                None,
                "previous_period",
                None,
                None,
                None,
            ]
        invalid_fields = [
            choice([None, "Net_Revenue"]),
            "year",
            choice([[None], ["shipment_mode"]]),
            -(2**31),
            -1,
        ]
        invalid_fields += [
            None,
            choice(["previous_period", "last_year"]),
            "value",
            "DESC",
            0,
        ]
        return tuple(
            invalid if self.random.random() < 0.03 else valid
            for valid, invalid in zip(valid_fields, invalid_fields)
        )

    def _mostly(self, default: str, *edge_cases: str | None) -> str | None:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.08 else default
        )
