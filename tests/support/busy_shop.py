"""Synthetic shop dataset with enough order lines to test partitioning and data skew."""

from __future__ import annotations

from starmart.model.tables import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

LINE_COUNT = 6000

_orders = [
    (key, key % 21, f"2025-0{1 + key % 3}-01", "Online", "Completed", None)
    for key in range(300)
]
_products = [(key, f"Item {key}", key % 3, 9, key % 7, 1) for key in range(1200)]
_lines = [
    (key, key // 20 + 1, key % 2 * (key % 1201), 1 + key % 3, key % 50, key % 5 or None)
    for key in range(LINE_COUNT)
]

# Product 0 is a hot key that accounts for half of all order lines. Orders, products and order lines
# each contain one duplicate, and a few rows have orphaned foreign keys.
LARGE_DATASET = {
    CUSTOMERS: [
        (key, f"Customer {key}", None, None, None, None, None) for key in range(20)
    ],
    CATEGORIES: [(0, "Tools", "Home"), (1, "Toys", "Leisure")],
    PRODUCTS: [*_products, _products[5]],
    ORDERS: [*_orders, _orders[5]],
    ORDER_ITEMS: [
        *_lines,
        _lines[5],
        (LINE_COUNT, None, 1, 1, 1, 0),
        (LINE_COUNT + 1, 1, None, 1, 1, 0),
    ],
}
