"""Generators for small random exports covering a wide range of data quality issues.

Values are drawn from small pools, so duplicate ids, ties and broken foreign keys are common. All names, addresses
and malformed CSV lines are synthetic.
"""

from __future__ import annotations

import csv
import io
import random

from starmart.model import rules, tables
from starmart.model.table import Table

_BATCH_NUMBERS = (1, 2, 4)
_EDGE_DAYS = ["1970-01-01", "2023-12-31", "2024-01-01", "2024-02-29"]
_DAYS = {
    0: [
        *_EDGE_DAYS,
        *[
            "2025-03-31",
            "2025-04-01",
            "2026-06-02",
            "2026-07-02",
            "2026-08-01",
            "2026-08-31",
        ]
        * 2,
    ],
    1: ["2025-04-01", "2026-08-31", "2026-09-01", "2026-09-15", "2026-09-30"],
    2: ["2026-09-15", "2026-09-30", "2026-10-01", "2026-10-31"],
    4: ["2024-02-29", "2026-10-31", "2026-12-30", "2026-12-31", "2027-01-01"],
}
_EDGE_CASE_TEXT = [
    "",
    " ",
    'Ada "A" Quill',
    "Quill, Ada",
    "back\\slash",
    "two\nlines",
    "Zoé",
    "ザイン",
    "😀",
    "￮",
]
_PRICES = [
    "0",
    "0.01",
    "-4.50",
    "5",
    "5",
    "19.99",
    "19.99",
    "100",
    "250.25",
    "99999999.99",
]
_VALUE_POOLS = {
    "customer_name": [
        "Ada Quill",
        " ada quill",
        "Bo Fenn",
        "Cy Marsh",
        "Di Vale",
        *_EDGE_CASE_TEXT,
    ],
    "email": [
        "",
        "  ",
        " Ada@Shop.example ",
        "ada@shop.example",
        *(f"c{n}@shop.example" for n in range(25)),
    ],
    "city": [
        "Rabat",
        " rabat ",
        "FEZ",
        "Fès",
        "Tanger",
        "\tAgadir",
        "Casablanka",
        "Marrakech",
        "",
    ],
    "country": ["MA", "MA", " ma", "MAR", "FR", ""],
    "signup_date": [
        "2019-05-05",
        "2024-02-29",
        "2024-02-01",
        "2026-07-15",
        "2027-03-01",
    ],
    "segment": [*rules.SEGMENTS, "retail", ""],
    "category_id": [1, 2, 3, 4, 5, 6],
    "category_name": ["Lamps", "Rugs", "Rugs", "UNKNOWN", "Tea, Coffee", ""],
    "department": ["Home", "Home", "Food", ""],
    "product_name": [
        "brass lamp",
        "Brass LAMP 2",
        "wool rug",
        "green tea",
        *_EDGE_CASE_TEXT,
    ],
    "unit_price": _PRICES,
    "cost_price": _PRICES,
    "amount": _PRICES,
    "budget_amount": [*_PRICES, "400", "2000"],
    "discount_amount": ["0", "0", "0.01", "1.25", "5", "-2"],
    "active_flag": [1, 1, 0, 2],
    "channel": [*rules.CHANNELS * 3, "online", " Store", ""],
    "order_status": [
        *["Completed"] * 8,
        *rules.ORDER_STATUSES,
        "Returned",
        "completed",
        "",
    ],
    "quantity": [1, 1, 1, 2, 2, 3, 7, 0, -1, 40000],
    "payment_method": [*rules.PAYMENT_METHODS * 2, "CARD ", "Cheque", ""],
    "payment_status": [*["Paid"] * 4, *rules.PAYMENT_STATUSES, "paid"],
    "movement_type": [*rules.MOVEMENT_TYPES * 4, "in", "ADJUST"],
    "warehouse": ["North", "north", "South", ""],
    "year": [2025, 2026, 2026],
    "month": [3, 4, 6, 7, 8, 13],
    "budget_qty": [0, 5, 12, -1],
}
# (row count, id pool size) for each table.
_SIZES = {
    tables.CUSTOMERS: (50, 24),
    tables.CATEGORIES: (8, 0),
    tables.PRODUCTS: (28, 16),
    tables.ORDERS: (110, 70),
    tables.ORDER_ITEMS: (260, 300),
    tables.PAYMENTS: (120, 140),
    tables.STOCK_MOVEMENTS: (120, 140),
    tables.BUDGET: (260, 400),
}
_ID_RANGES = {
    table.key: id_count for table, (_, id_count) in _SIZES.items() if id_count
}
_MALFORMED_FIELDS = [
    *(
        "n/a",
        " 7",
        "+7",
        "1.0",
        "1e3",
        "٣",
        "-",
        "007",
        "-0",
        '"5"',
        '""',
        "1.",
        ".5",
        "1.234",
        "100000000",
    ),
    *(
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "2025-02-29",
        "2025-2-3",
        "0000-01-01",
    ),
    *('"open', '"a"b', 'mid"quote', '"a""b"', '"a,b"', '"\\"'),
]


def _generate_rows(
    rng: random.Random, table: Table, count: int, batch_no: int
) -> list[tuple]:
    rows = [
        tuple(_generate_value(rng, column, batch_no) for column in table.columns)
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 10)


def _generate_value(rng: random.Random, column: str, batch_no: int) -> object:
    if rng.random() < 0.06:
        return None
    if column in _ID_RANGES:
        id_value = rng.randrange(-1, _ID_RANGES[column] * (3 + batch_no) // 3)
        return id_value + 2**40 if id_value % 7 == 3 else id_value
    if column == "channel" and batch_no > 1 and rng.random() < 0.2:
        return "Kiosk"
    return rng.choice(_VALUE_POOLS.get(column, _DAYS[batch_no]))


def _to_csv_line(fields: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n").replace("\n", " ")


def _make_malformed_line(rng: random.Random, row: tuple) -> str:
    line = _to_csv_line(row)
    position = rng.randrange(len(row))
    with_bad_field = _to_csv_line(
        (*row[:position], "@@", *row[position + 1 :])
    ).replace("@@", rng.choice(_MALFORMED_FIELDS))
    return rng.choice(
        [*[with_bad_field] * 6, "", f"{line},", line[: rng.randrange(len(line))]]
    )
