"""Identity resolution for customers registered under multiple ids, which duplicate-key checks cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
)

from starmart.functions.text import blank_to_null
from starmart.operators.components import connected_components, link_by_value
from starmart.operators.joins import aggregate_by_key
from starmart.sources.staging import open_staging


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer id with the id and size of its identity group.

    Ids are linked if they share an email, or a name and signup date, ignoring case and surrounding spaces. Each
    group is a connected component of these links, identified by its smallest customer id.
    """
    customers = open_staging(spark, location).customers
    email, name = (
        lower(blank_to_null(column)) for column in ("email", "customer_name")
    )
    match_keys = array(
        concat(lit("email "), email),
        concat(col("signup_date").cast("string"), lit(" "), name),
    )
    edges = link_by_value(
        customers.select("customer_id", explode(match_keys).alias("trait")),
        "customer_id",
        "trait",
    )

    non_root_members = connected_components(edges).selectExpr(
        "node AS customer_id", "component AS group_id"
    )
    group_sizes = aggregate_by_key(
        non_root_members, "group_id", (count("*") + 1).alias("group_size")
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .join(group_sizes, "group_id", "left")
        .selectExpr("customer_id", "group_id", "coalesce(group_size, 1L) AS group_size")
    )
