"""Customer matching jobs that run on a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.identity import likeness, resolution
from forecourt.sources.layer import Layer
from forecourt.sources.stored import open_tables


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers that differ only in phone formatting or a misspelt name."""
    return likeness.find_similar_customer_pairs(
        open_tables(spark, data_dir)["shop_customers"]
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers whose shared names or phones make lookups ambiguous."""
    return likeness.build_identity_clusters(
        open_tables(spark, data_dir)["shop_customers"]
    )


def resolve_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    across_phones: bool = False
) -> DataFrame:
    """Deduplicate customers, remap their sales, and return each row's surviving customer."""
    layer = Layer(spark, output)
    resolution.resolve_customers(open_tables(spark, data_dir), layer, across_phones)
    return layer[resolution.PERSONS]
