"""Resolve email addresses into customer identities, since orders have no customer id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.functions.text import normalise
from gatekit.operators.components import connected_components
from gatekit.operators.joins import lookup
from gatekit.sources.scratch import materialize


def resolve_identities(orders: DataFrame) -> DataFrame:
    """Return each email with the minimum email and the size of its identity group.

    Emails that share a customer name are linked, and each connected component is a group. Each
    email gets an edge only to the minimum email for its name, which avoids generating all pairs.
    """
    email = F.col("email")
    name = normalise(F.col("customer_name"))
    valid_name = F.when((name != "") & ~name.contains("{"), name)
    email_name_pairs = orders.where(email.contains("@") & ~email.contains("{")).select(
        normalise(email).alias("email"), valid_name.alias("name")
    )
    email_name_pairs = materialize(email_name_pairs.distinct(), "address-uses")

    with_name = email_name_pairs.where(F.col("name").isNotNull())
    min_emails = with_name.groupBy("name").agg(F.min("email").alias("anchor"))
    components = connected_components(
        lookup(with_name, min_emails, ["name"], "inner"), "email", "anchor"
    )
    components = components.toDF("email", "group_email")
    group_sizes = components.groupBy("group_email").agg(
        (F.count("*") + 1).alias("group_size")
    )

    emails = (
        email_name_pairs.select("email").distinct().join(components, "email", "left")
    )
    grouped = emails.withColumn("group_email", F.coalesce("group_email", "email"))
    return lookup(grouped, group_sizes, ["group_email"]).fillna(1, ["group_size"])
