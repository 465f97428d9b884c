"""Retail reference data and business rules shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

# Allowed values for each categorical column, as defined in the data dictionary.
SEGMENTS = ("Retail", "SMB", "Enterprise")
CHANNELS = ("Online", "Store", "Partner")
ORDER_STATUSES = ("Completed", "Returned", "Cancelled", "Shipped")
PAYMENT_METHODS = ("Card", "Cash", "Transfer")
PAYMENT_STATUSES = ("Paid", "Pending", "Refunded", "Cancelled")
MOVEMENT_TYPES = ("IN", "OUT")

# Statuses for orders that count as revenue, fulfilled orders, and payments that count toward an order's total.
REVENUE_STATUSES = ("Completed",)
FULFILLED_STATUSES = ("Completed", "Shipped")
COVERING_PAYMENT_STATUSES = ("Paid", "Pending")

# Conformed city and region, keyed by each known spelling (trimmed and upper-cased).
GEOGRAPHY = {
    "CASABLANCA": ("Casablanca", "Grand Casablanca"),
    "RABAT": ("Rabat", "Rabat-Salé"),
    "MARRAKECH": ("Marrakech", "Marrakech-Safi"),
    "FES": ("Fes", "Fès-Meknès"),
    "FEZ": ("Fes", "Fès-Meknès"),
    "TANGIER": ("Tangier", "Tanger-Tétouan"),
    "TANGER": ("Tangier", "Tanger-Tétouan"),
    "AGADIR": ("Agadir", "Souss-Massa"),
}
# Lookups from country code to country name, and from sales channel to channel type.
COUNTRY_NAMES = {"MA": "Morocco"}
CHANNEL_TYPES = {"Online": "Digital", "Store": "Physical", "Partner": "Indirect"}

# Defaults for missing or unrecognized values.
UNKNOWN = "Unknown"
UNKNOWN_CATEGORY = "UNKNOWN"
UNKNOWN_EMAIL = "unknown@unknown.com"
DEFAULT_WATERMARK = date(2000, 1, 1)

# SQL predicates for order lines that qualify as sales, and for those with suspect values that need review.
SELLABLE_LINE = "quantity > 0 AND unit_price >= 0"
SUSPECT_LINE = "quantity <= 0 OR unit_price < 0 OR discount_amount < 0"


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the warehouse. Tenure is calculated as of ``last_day``."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The calendar ends on {self.last_day}, before it starts on {self.first_day}."
            )

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def covers(self, date_col: str) -> Column:
        return col(date_col).between(self.first_day, self.last_day)


DEFAULT_CALENDAR = Calendar(date(2024, 1, 1), date(2026, 12, 31))
