"""Fuzzy matching and clustering of customer records by name and phone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.people import phone_number, normalize_name
from forecourt.operators.components import connected_components
from forecourt.operators.edit_distance import find_similar_pairs
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize


def find_similar_customer_pairs(customers: DataFrame) -> DataFrame:
    """Return customer pairs with the same normalized phone number and names within two edits."""
    normalized = customers.select(
        "customer_id",
        phone_number("phone").alias("number"),
        normalize_name("person_name").alias("name"),
    )
    pairs = find_similar_pairs(normalized, "customer_id", block="number", text="name")
    return pairs.withColumnRenamed("id", "customer_id")


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Assign ``cluster_id`` and ``cluster_size`` by transitively linking equal names and phones.

    Empty names and phones without a digit create no links. Customers that share a value are
    represented by their smallest id, so the cost of a common name is linear in its rows, and only
    the edges between those representatives are used to compute connected components.
    """
    by_name = _min_id_per_shared_value(
        customers.filter(F.col("person_name") != ""), "person_name"
    )
    by_phone = _min_id_per_shared_value(
        customers.filter(F.col("phone").rlike("[0-9]")), "phone"
    )
    linked = lookup(customers, by_name, "person_name", "left")
    linked = lookup(linked, by_phone, "phone", "left", keys_like=customers)
    edge_columns = ["person_name_holder", "phone_holder"]
    node = F.coalesce(*edge_columns, "customer_id").alias("node")
    linked = materialize(linked.select("customer_id", *edge_columns, node))

    components = connected_components(linked.select(edge_columns).dropna())
    cluster_id = F.coalesce("component", "node").alias("cluster_id")
    clustered = lookup(linked, components, "node", "left")
    clustered = materialize(clustered.select("customer_id", cluster_id))
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup(clustered, cluster_sizes, "cluster_id")


def _min_id_per_shared_value(customers: DataFrame, column: str) -> DataFrame:
    """Return the smallest customer id for each ``column`` value shared by multiple customers."""
    min_id = F.min("customer_id").alias(f"{column}_holder")
    by_value = customers.groupBy(column).agg(min_id, F.count("*").alias("count"))
    return by_value.filter(F.col("count") > 1).drop("count")
