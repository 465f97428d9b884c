"""Build the members of the four dimensions, before surrogate key assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, datediff, lit

from starmart.functions.dates import DATE_ATTRIBUTES
from starmart.functions.mapping import map_values
from starmart.functions.text import normalize_name
from starmart.model import rules
from starmart.model.rules import Calendar
from starmart.model.tables import DIM_PRODUCT
from starmart.operators.dedup import keep_first

# Deduplication keeps the first row per customer in this sort order.
CUSTOMER_DEDUP_ORDER = (
    "signup_date",
    "customer_name",
    "segment",
    "city",
    "country",
    "email",
)


def build_date_members(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension: one row per day, with a YYYYMMDD date key."""
    days = spark.range(calendar.days, numPartitions=1).select(
        date_add(lit(calendar.first_day), col("id").cast("int")).alias("day")
    )
    return days.select(
        *(derive(col("day")).alias(name) for name, derive in DATE_ATTRIBUTES.items())
    )


def filter_named_customers(customers: DataFrame) -> DataFrame:
    """Drop customer rows with a null name. This filter is applied before deduplication."""
    return customers.filter("customer_name IS NOT NULL")


def build_customer_members(customers: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one conformed row per customer with a non-null name."""
    return conform_customers(
        keep_first(
            filter_named_customers(customers), ["customer_id"], CUSTOMER_DEDUP_ORDER
        ),
        calendar,
    )


def conform_customers(customers: DataFrame, calendar: Calendar) -> DataFrame:
    """Standardize geography, fill in missing emails and compute tenure as of the calendar's last day."""
    cities = {source_city: city for source_city, (city, _) in rules.GEOGRAPHY.items()}
    regions = {
        source_city: region for source_city, (_, region) in rules.GEOGRAPHY.items()
    }
    return customers.select(
        col("customer_id").alias("customer_id_src"),
        "customer_name",
        coalesce("email", lit(rules.UNKNOWN_EMAIL)).alias("email"),
        map_values(normalize_name("city"), cities, rules.UNKNOWN).alias("city"),
        map_values(normalize_name("city"), regions, rules.UNKNOWN).alias("region"),
        "country",
        map_values(normalize_name("country"), rules.COUNTRY_NAMES, rules.UNKNOWN).alias(
            "country_name"
        ),
        "signup_date",
        datediff(lit(calendar.last_day), "signup_date").alias("tenure_days"),
        "segment",
    )


def build_product_members(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join products to their categories, keeping inactive, uncategorized and duplicate rows."""
    members = products.join(categories, "category_id", "left").withColumnRenamed(
        "product_id", "product_id_src"
    )
    return members.select(*DIM_PRODUCT.attributes)


def build_channel_members(orders: DataFrame) -> DataFrame:
    """Return one row per distinct order channel, including null. Channel names are not normalized."""
    return (
        orders.select(col("channel").alias("channel_name"))
        .distinct()
        .withColumn("channel_type", channel_type())
    )


def channel_type() -> Column:
    return map_values("channel_name", rules.CHANNEL_TYPES, rules.UNKNOWN)
