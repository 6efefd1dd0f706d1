"""Generate small input tables with many edge cases. All text is synthetic and intentionally malformed.

Values are drawn from small pools so that ids, dates, amounts and timestamps have frequent duplicates and ties.
"""

import math
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from ledgerloom.sources import feeds

_BAD_DATES = [
    None,
    "31/01/2024",
    "2024-02-30",
    "2024-06",
    "2024-01-31 09:30:00",
    " 2024-01-05",
    "2024-01-05\n",
    "soon",
]
_EDGE_DATES = [
    "2023-12-01",
    "2023-12-31",
    "2024-2-29",
    "2024-12-31",
    "2025-01-01",
    "2025-5-1",
]
_EXTREME_DATES = ["0987-6-5", "9999-12-31"]
_EDGE_LABELS = [None, "  ", "web\t", "straße", "ｚ", "𝒜"]
_EDGE_AMOUNTS = [None, math.nan, 0.0, -0.0, -12.5, 31_000.0]
_PROVIDERS = [
    "Acme",
    " acme ",
    "Acne",
    "Acnes",
    "Ac𝒜e",
    "A",
    "B",
    'Say "hi", Ltd',
    "back\\slash\\",
    "#1",
    "two\nlines",
]
_CSV_HEADERS = [
    "expense_id,date,provider,category,amount_usd,country",
    '"amount_usd",memo,"expense_id",provider,provider,date',
    'expense_id,"date',
    "",
]
_CSV_NUMBERS = ["7", "007", "-3.5", "1e3", "1.", " 4", "9" * 19]
_CSV_FIELDS = [*_CSV_NUMBERS, "2024-1-5", "NA", '"null"', "", '""', '"a,""b"""', 'x"y']


class _MessyDataGenerator(random.Random):
    def mostly(self, typical_values: Sequence, edge_cases: Sequence = (None,)):
        return self.choice(edge_cases if self.random() < 0.15 else typical_values)

    def id(self, count: int) -> int | None:
        return self.mostly(range(count), [None, None, -1, 2**63 - 1])

    def day(self) -> str | None:
        month = self.randint(1, 12)
        day = self.choice([1, 1, 2, 8, 9, 28])
        edge_cases = _BAD_DATES + _EDGE_DATES + _EXTREME_DATES
        return self.mostly(
            [f"2024-{month}-{day}", f"2024-{month:02d}-{day:02d}"], edge_cases
        )

    def label(self, *names: str) -> str | None:
        name = self.choice(names)
        return self.mostly([name, name.lower(), f" {name.upper()} "], _EDGE_LABELS)

    def country(self) -> str | None:
        return self.label("Norland", "Río Sur", "Rio Sur")

    def amount(self) -> float | None:
        return self.mostly(
            [19.99, 40.01, 60.0, self.randint(1, 500_000) / 100], _EDGE_AMOUNTS
        )

    def stamp(self) -> datetime:
        # The first timestamp falls in a daylight saving time gap, so it does not exist in some time zones.
        start = self.mostly(
            [datetime(2024, 3, 10, 2, 30), datetime(2024, 4, 6)], [datetime(1970, 1, 1)]
        )
        return start + timedelta(
            self.choice([-7, 0, 30, 60, 61, 300]),
            microseconds=self.choice([-1, 0, 0, 1]),
        )

    def term(self) -> list:
        dates = self.day(), self.mostly([self.day()])
        status = self.label("Active", "Active", "Cancelled")
        return [
            self.id(12),
            self.label("Basic", "Élite"),
            *dates,
            status,
            self.amount(),
        ]

    def rows(
        self, table: feeds.Table, count: int, make_row: Callable[[int], list]
    ) -> tuple[str, list[dict]]:
        rows = [
            dict(zip(table.columns, make_row(index), strict=True))
            for index in range(count)
        ]
        rows += self.choices(rows, k=count // 5)
        self.shuffle(rows)
        return table.name, rows

    def csv_lines(self) -> tuple[str, list[dict]]:
        lines = [(f"{i}.csv", 1, header) for i, header in enumerate(_CSV_HEADERS)]
        for line_number in range(2, 300):
            fields = [
                self.mostly(["12", "2024-02-03", ""], _CSV_FIELDS)
                for _ in range(self.randint(0, 7))
            ]
            lines.append(
                (f"{self.mostly([0, 1], [2, 3, 4])}.csv", line_number, ",".join(fields))
            )
        table = feeds.EXPENSE_CSV_LINES
        return table.name, [
            dict(zip(table.columns, (i, *line), strict=True))
            for i, line in enumerate(lines)
        ]


def generate_messy_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _MessyDataGenerator(seed)

    def make_sale(_: int) -> list:
        amounts = [gen.mostly([1.0, 2.5], _EDGE_AMOUNTS), gen.amount(), gen.amount()]
        date_and_country = [gen.day(), gen.country()]
        ids = [gen.id(400), gen.id(40), gen.id(3)]
        return [*ids, *date_and_country, *amounts, gen.id(4), gen.amount(), gen.stamp()]

    def make_payment(_: int) -> list:
        return [
            gen.id(400),
            gen.id(450),
            gen.day(),
            gen.label("Card", "Bank"),
            gen.amount(),
            gen.stamp(),
        ]

    def make_expense(_: int) -> list:
        provider = gen.mostly(_PROVIDERS)
        category = gen.label("Marketing", "Rent")
        return [
            gen.id(300),
            gen.day(),
            provider,
            category,
            gen.amount(),
            gen.country(),
            gen.stamp(),
        ]

    def make_customer(_: int) -> list:
        return [
            gen.id(35),
            gen.country(),
            gen.label("Web", "Fair"),
            gen.label("Small", "Large"),
            gen.day(),
        ]

    def make_employee(_: int) -> list:
        return [
            gen.id(30),
            gen.label("Sales", "Legal"),
            gen.amount(),
            gen.country(),
            gen.day(),
        ]

    def make_subscription_update(index: int) -> list:
        is_deleted = gen.random() < 0.2
        row = [gen.randrange(120, 200), *([None] * 6 if is_deleted else gen.term())]
        return [index, *row, is_deleted, gen.stamp()]

    def make_customer_update(index: int) -> list:
        return [
            index,
            gen.randrange(20, 40),
            gen.label("Norland"),
            gen.label("Small", "Large"),
            gen.stamp(),
        ]

    def make_currency(_: int) -> list:
        updated = gen.choice([None, date(2025, 1, 1), date(2025, 1, 2)])
        return [
            gen.id(3),
            gen.mostly(["AAA", " bbb"]),
            "Crown",
            None,
            gen.mostly([0.5, 1.25, 3.0]),
            updated,
        ]

    def make_fx_rate(_: int) -> list:
        date_key = gen.mostly([20240201, 20240208, 20240231, 20240601, 20241109])
        return [gen.id(5), gen.id(3), date_key, gen.mostly([0.5, 1.25, 3.0])]

    def make_remittance(index: int) -> list:
        return [index, gen.id(4), gen.amount()]

    def make_budget_line(_: int) -> list:
        labels = [
            gen.country(),
            gen.label("Revenue", "Spend", "Capital"),
            gen.label("Marketing", "Reserve"),
        ]
        return [gen.id(150), gen.day(), *labels, gen.amount()]

    return dict(
        [
            gen.rows(feeds.TRANSACTIONS, 700, make_sale),
            gen.rows(feeds.PAYMENTS, 500, make_payment),
            gen.rows(feeds.EXPENSES, 500, make_expense),
            gen.rows(feeds.CUSTOMERS, 60, make_customer),
            gen.rows(feeds.EMPLOYEES, 40, make_employee),
            gen.rows(feeds.SUBSCRIPTIONS, 200, lambda _: [gen.id(160), *gen.term()]),
            gen.rows(feeds.SUBSCRIPTION_UPDATES, 200, make_subscription_update),
            gen.rows(feeds.CUSTOMER_UPDATES, 200, make_customer_update),
            gen.rows(feeds.CURRENCIES, 8, make_currency),
            gen.rows(feeds.FX_RATES, 40, make_fx_rate),
            gen.csv_lines(),
            gen.rows(feeds.PAYMENT_REMITTANCES, 350, make_remittance),
            gen.rows(feeds.BUDGET_LINES, 200, make_budget_line),
        ]
    )
