"""Group customers by shared contact details so that each household is contacted only once."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from tallyhouse.primitives.components import connected_components
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint


def linked_customers(records: DataFrame) -> DataFrame:
    """Group customers into connected components linked by shared emails or phone numbers.

    ``group_id`` is the lowest customer id in the group. Customers who share a contact get an edge only to
    that contact's lowest id, so the edge count stays linear rather than quadratic, even for an office
    number shared by millions.
    """
    customers = records.filter(col("customer_id").isNotNull())
    contacts = _normalize_contacts(customers)
    shared_contacts = checkpoint(
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("highest"))
        .filter(col("low") < col("highest"))
        .drop("highest")
    )
    edges = lookup_join(contacts, shared_contacts, "contact", "inner").select(
        "low", col("customer_id").alias("high")
    )
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked = lookup_join(members, checkpoint(groups), "component").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(linked, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _normalize_contacts(records: DataFrame) -> DataFrame:
    """Return trimmed, ASCII-lowercased emails and digits-only phones, dropping empty values and all-zero phones."""
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone = regexp_replace("phone", "[^0-9]", "")
    contacts = array(
        when(email != "", concat(lit("email:"), email)),
        when(col("phone").rlike("[1-9]"), concat(lit("phone:"), phone)),
    )
    return records.select("customer_id", explode(contacts).alias("contact")).filter(
        col("contact").isNotNull()
    )
