"""A synthetic shop dataset small enough to verify by hand, with one example of each common data quality issue."""

from __future__ import annotations

from starmart.model.tables import (
    BUDGET,
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    STOCK_MOVEMENTS,
)
from starmart.sources.exports import BATCH_TABLES, FEED_LINES

CLEAN_SHOP_DATA = {
    CUSTOMERS: [
        (2, "Bo Fenn Jr", "bo@shop.example", "Agadir", "MA", "2024-02-03", "Retail"),
        (2, "Bo Fenn", None, "Fez", "FR", "2024-02-03", "SMB"),
        (1, "Ada Quill", " ada@shop.example ", " rabat ", "ma", "2024-01-12", "Retail"),
        (3, None, None, "Rabat", "MA", "2024-03-01", "Retail"),
        (None, "No Id", None, None, None, None, None),
    ],
    CATEGORIES: [(10, "Lamps", "Home"), (20, "Tea", "Food")],
    PRODUCTS: [
        (100, "brass lamp", 10, 120, 70, 1),
        (200, "green tea", 20, 10, 4, 1),
        (300, "old stock", 99, 0, 6, 0),  # inactive, in an unknown category
    ],
    ORDERS: [
        (1000, 1, "2025-01-05", "Online", "Completed", "Rabat"),
        (1001, 2, "2025-01-20", "Store", "Completed", "Fes"),
        (1002, 1, "2025-02-10", "Online", "Returned", "Rabat"),
        (1003, 9, "2025-03-18", "Online", "Completed", "Agadir"),  # unknown customer
    ],
    ORDER_ITEMS: [
        (1, 1000, 100, 2, 120, 15),
        (2, 1000, 200, 3, 10, 0),
        (3, 1001, 300, 1, 0, 0),
        (4, 1001, 100, -1, 120, 0),  # negative quantity
        (5, 1002, 200, 5, 10, None),
        (6, 1003, 100, 1, 130, 0),
        (7, 1001, 999, 1, 8, 0),  # unknown product
    ],
    PAYMENTS: [
        (50, 1000, "2025-01-05", "Card", "Paid", 200),
        (51, 1000, "2025-02-04", "Card", "Pending", 50),
        (52, 1002, "2025-02-12", "Cash", "Refunded", -50),
        (53, 7777, "2025-03-25", "Card", "Paid", 9),  # unknown order
    ],
    STOCK_MOVEMENTS: [
        (90, 100, "2025-01-01", "IN", 10, "North"),
        (91, 100, "2025-03-11", "OUT", 2, "North"),
        (92, 999, "2025-01-02", "IN", 1, "North"),  # unknown product
    ],
    BUDGET: [
        (1, 2025, 1, 10, "Online", 400, 2),
        (2, 2025, 1, 20, "Online", 0, 0),
        (3, 2025, 1, 20, "Store", 50, 5),  # no matching sales
    ],
    BATCH_TABLES[ORDERS]: [
        (1004, 2, "2025-04-03", "Store", "Completed", "Fes", 1),
        (
            1005,
            1,
            "2025-03-18",
            "Online",
            "Completed",
            "Rabat",
            1,
        ),  # on the watermark date
        (
            1000,
            1,
            "2025-04-04",
            "Online",
            "Returned",
            "Rabat",
            1,
        ),  # resent with changes
        (
            1006,
            4,
            "2025-04-17",
            "Kiosk",
            "Completed",
            "Fes",
            1,
        ),  # new customer and channel
        (None, 1, "2025-04-30", "Online", "Completed", "Rabat", 1),
        (1007, 1, "2025-05-02", "Online", "Shipped", "Rabat", 2),
        (
            1008,
            1,
            "2025-04-10",
            "Online",
            "Completed",
            "Rabat",
            2,
        ),  # late-arriving order
    ],
    BATCH_TABLES[ORDER_ITEMS]: [
        (8, 1004, 200, 1, 10, 0, 1),
        (8, 1004, 200, 1, 10, 0, 1),  # duplicate within the batch
        (9, 1005, 200, 1, 10, 0, 1),
        (1, 1000, 100, 3, 120, 15, 1),  # resent with changes
        (0, 1006, 400, 1, 30, 0, 1),  # id lower than any loaded id, and a new product
        (10, 1007, 100, 1, 120, 0, 2),
        (5, 1002, 200, 0, 10, None, 2),  # quantity corrected to zero
    ],
    BATCH_TABLES[PAYMENTS]: [
        (54, 1004, "2025-04-23", "Cash", "Paid", 20, 1),
        (
            55,
            1001,
            "2025-03-20",
            "Cash",
            "Paid",
            8,
            1,
        ),  # after the orders watermark, before the payments watermark
    ],
    FEED_LINES: [
        (1, "customers", 1, 1, 1, ",".join(CUSTOMERS.columns)),
        (
            2,
            "customers",
            1,
            1,
            2,
            '4,"Vale, Di",di@shop.example,tanger,MA,2025-04-01,Retail',
        ),
        (3, "customers", 1, 1, 3, "2,Bo Fenn,first@shop.example,Fez,MA,2024-02-03,SMB"),
        (4, "customers", 1, 1, 4, "2,Bo Fenn,last@shop.example,Agadir,MA,,Enterprise"),
        (5, "customers", 1, 1, 5, "5,Bad Date,,,,2025-02-30,"),
        (6, "products", 2, 2, 1, ",".join(PRODUCTS.columns)),
        (7, "products", 2, 2, 2, "400,mint tea,20,30,12.5,1"),
        (8, "products", 2, 2, 3, "100,brass lamp,10,120,80,1"),
        (9, "products", 2, 2, 4, ""),
    ],
}
