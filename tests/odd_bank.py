"""A small synthetic bank dataset covering the edge cases that the schema allows.

It includes a hot customer key with a third of the rows, a large group of duplicates, orphan and null keys, ties,
empty months, dates far outside the calendar, extreme amounts and strings that exceed every length limit.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from tallyhouse.schema import (
    CUSTOMER_FEED,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    FACT_TRANSACTION,
    TRANSACTION_FEED,
)
from tests.builders import CATEGORY_ROWS, store

_AMOUNTS = [
    "-10",
    "-10",
    "-10",
    "-0.01",
    "-0.02",
    "-25.55",
    "-300",
    "-1234.5",
    "0",
    "40",
    "2000",
]
_EXTREME_AMOUNTS = ["-9999999999.99", "9999999999.99"]
_NAMES = ["Ana", ' O"Neil, \\ Jo ', "two\r\nlines", "", "nan", "𠮷" * 100]
_CHANNELS = ["POS", "ATM", "Online", "online", "POS ", "", "𠮷" * 20]
_BOUNDARY_DATES = [
    date(2026, 6, 1) - timedelta(days=n)
    for n in (-40, -1, 0, 1, 29, 30, 59, 60, 89, 90, 365, 366)
]
_OUTLIER_DATES = [
    date(2019, 2, 28),
    date(2021, 10, 4),
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2027, 3, 1),
]


def write_empty_bank(output_dir: Path) -> str:
    store(output_dir, DIM_CATEGORY, CATEGORY_ROWS)
    for table in (DIM_CUSTOMER, FACT_TRANSACTION, CUSTOMER_FEED, TRANSACTION_FEED):
        store(output_dir, table, [])
    return str(output_dir)


def write_edge_case_bank(output_dir: Path, seed: int = 1) -> str:
    generator = _BankDataGenerator(seed)
    customers = generator.customers()
    fact_rows = generator.fact(customers)
    store(
        output_dir,
        DIM_CATEGORY,
        [*CATEGORY_ROWS[:9], {"category_key": 20, "category_name": "Fees"}],
    )
    store(output_dir, DIM_CUSTOMER, customers)
    store(output_dir, FACT_TRANSACTION, fact_rows)
    store(output_dir, CUSTOMER_FEED, generator.customer_feed(customers))
    store(output_dir, TRANSACTION_FEED, generator.transaction_feed(fact_rows))
    return str(output_dir)


class _BankDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def rarely(self, outliers, default):
        return self.choice(outliers) if self.random() < 0.02 else default

    def attributes(self) -> dict:
        is_online = self.maybe([True, False])
        return {
            "account_number": self.maybe(["A-1", "9" * 30]),
            "customer_name": self.maybe(_NAMES),
            "age": self.maybe([0, 18, 35, 35, 70, 999]),
            "employment_status": self.maybe(["Employed", "employed ", "Retired", ""]),
            "segment": self.maybe(["Mass Market", "Affluent", "Affluent "]),
            "credit_score": self.maybe(
                [12, 579, 580, 649, 650, 700, 749, 750, 800, 800]
            ),
            "credit_tier": self.maybe(["Poor", "Good", "good", "Exceptional"]),
            "annual_income": self.maybe(
                [
                    "-5",
                    "29999.99",
                    30000,
                    "50000.5",
                    "74999.99",
                    75000,
                    150000,
                    _EXTREME_AMOUNTS[1],
                ]
            ),
            "has_active_loan": self.maybe([True, False, False]),
            "mortgage_balance": self.maybe([0, 90000]),
            "overdraft_protection": self.maybe([True, False]),
            "is_online_banking": is_online,
            "is_online_banking_active": is_online,
            "risk_score": self.maybe(["0.1"]),
            "account_type": self.maybe(["Checking", "CHECKING"]),
            "account_created_date": self.maybe(
                ["2022-01-31", "2023-03-31", "2025-12-01", "2025-12-02", "2026-09-15"]
            ),
            "current_balance": self.maybe(["-3.33", 0, 512, "70000.01"]),
        }

    def customers(self) -> list[dict]:
        keys = self.sample([-7, 0, 2**40, *range(1, 120)], 90)
        return [
            {"customer_key": key, "customer_id": i, **self.attributes()}
            for i, key in enumerate(keys)
        ]

    def fact(self, customers: list[dict]) -> list[dict]:
        keys = [customer["customer_key"] for customer in customers[:80]] + [
            None,
            None,
            555,
            556,
        ]
        rows = []
        for key in keys + keys[:1] * 40:
            start_date = date(2022, 3, 1) + timedelta(days=self.randrange(1500))
            for _ in range(self.choice([1, 2, 6, 15, 25])):
                txn_date = self.rarely(
                    _OUTLIER_DATES,
                    start_date + timedelta(days=int(self.expovariate(1 / 60))),
                )
                txn_date = (
                    self.choice(_BOUNDARY_DATES) if self.random() < 0.15 else txn_date
                )
                rows.append(
                    {
                        "transaction_id": self.randrange(3000),
                        "date_key": self.maybe([int(txn_date.strftime("%Y%m%d"))]),
                        "customer_key": key,
                        "category_key": self.maybe([1, 1, 2, 3, 7, 9, 20, 77]),
                        "amount": self.rarely(_EXTREME_AMOUNTS, self.choice(_AMOUNTS)),
                        "channel": self.maybe(_CHANNELS),
                        "txn_date": txn_date,
                    }
                )
        rows += self.choices(rows, k=60) + rows[:1] * 200
        return [
            {**row, "transaction_key": key}
            for row, key in zip(rows, self.sample(range(-50, 9000), len(rows)))
        ]

    def customer_feed(self, customers: list[dict]) -> list[dict]:
        rows = [
            {**self.attributes(), "customer_id": self.maybe(range(70, 140))}
            for _ in range(120)
        ] + customers[:20]
        for row in self.sample(rows[:120], 15):
            row[
                self.choice(
                    ["account_number", "customer_name", "credit_tier", "account_type"]
                )
            ] = ("x" * 101)
        # The contact details are synthetic test data.
        emails = [
            f"{prefix}{i}@example.com"
            for prefix in ("a", " A", "É", "é")
            for i in range(40)
        ] + [" ", "5"] * 9
        phones = [f"{prefix}{i}" for prefix in ("", "+ ") for i in range(90)] + [
            "000-000",
            "none",
        ] * 9
        return [
            {
                **row,
                "line_no": line_no,
                "email": self.maybe(emails),
                "phone": self.maybe(phones),
                "delivered_on": self.delivery_day(),
            }
            for row, line_no in zip(rows, self.sample(range(1000), len(rows)))
        ]

    def transaction_feed(self, fact_rows: list[dict]) -> list[dict]:
        rows = [
            {
                "transaction_id": self.rarely([None], self.randrange(2900, 3300)),
                "customer_id": self.rarely(
                    [None], self.choice([0, self.randrange(160), self.randrange(160)])
                ),
                "category": self.maybe(
                    [
                        "Dining",
                        "Dining",
                        "Fees",
                        "Payroll",
                        "Payroll",
                        "dining",
                        "Fees ",
                    ]
                ),
                "txn_date": self.rarely(
                    [None, *_OUTLIER_DATES],
                    date(2026, 12, 31) - timedelta(days=self.randrange(300)),
                ),
                "amount": self.rarely([None, *_EXTREME_AMOUNTS], self.choice(_AMOUNTS)),
                "channel": self.rarely(["𠮷" * 21], self.maybe(_CHANNELS)),
            }
            for _ in range(300)
        ]
        redelivered = [
            {**row, "customer_id": 1, "category": "Dining"}
            for row in self.sample(fact_rows, 20)
        ]
        duplicates = (
            self.choices(rows, k=50)
            + [{**redelivered[0], "transaction_id": 7777, "txn_date": "2026-07-07"}]
            * 150
        )
        return [
            {**row, "delivered_on": self.delivery_day()}
            for row in rows + redelivered + duplicates
        ]

    def delivery_day(self) -> date | None:
        return self.maybe(
            [date(2026, 6, 8) + timedelta(weeks=week) for week in range(26)]
        )
