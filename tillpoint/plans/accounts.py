"""Which customer ids of the order feed belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.text import trim_lower
from tillpoint.operators import linked_groups
from tillpoint.sources import read_raw


def customer_identity_groups(orders: DataFrame) -> DataFrame:
    """One row per customer id with its ``account_id``, the smallest id of the same person.

    Ids belong together if they have used the same email address, directly or through
    other ids.  Addresses are compared without spaces around them and in lower case;
    text without an '@' is no address.  An id that shares no address is an account of its own.
    """
    known = orders.where(F.col("customer_id").isNotNull()).select("customer_id", trim_lower("email").alias("email"))
    groups = linked_groups(known.where(F.contains("email", F.lit("@"))), "customer_id", "email")
    groups = groups.select(F.col("node").alias("customer_id"), "component")
    ids = known.select("customer_id").distinct().join(groups, "customer_id", "left")
    return ids.select("customer_id", F.coalesce("component", "customer_id").alias("account_id"))


def run_customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_groups(read_raw(spark, root, "raw_orders"))
