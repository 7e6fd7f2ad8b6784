"""Customer identity resolution: match records that belong to the same person and merge them.

A false merge is worse than a missed duplicate. There are two matching rules:

* **Same phone number and similar name**: merged automatically. Names are normalized to ignore case,
  accents, titles and word order, and may differ by a typo. Household members share a number but
  not a name, so they stay separate, as do a parent and a child distinguished by ``Jr.``.
* **Same rare name on two numbers**: may be one person with a second phone, but the data cannot rule
  out two people with the same name. These pairs are listed for review and merged only on request.

Placeholder names and phone numbers are excluded from matching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.people import core_name, generation, phone_number
from forecourt.functions.text import normalize_separators, stored_length
from forecourt.operators.components import connected_components
from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.edit_distance import find_similar_pairs
from forecourt.operators.groups import union_all
from forecourt.operators.joins import lookup
from forecourt.plans.integrity.duplicates import remap_foreign_keys
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import checkpoint, materialize
from forecourt.tables import (
    CUSTOMERS,
    Tables,
    get_child_references,
    get_stored_table_specs,
    merge_warehouse_tables,
)

PERSONS = "customer_persons"
"""Table of all original customer rows, each with the ``survivor_id`` it resolves to."""

CANDIDATES = "customer_candidates"
"""Table of unmerged pairs (``customer_id``, ``other_id``) that exclusively share a rare name."""

# Values entered when the buyer's name is unknown, as normalized by core_name.
PLACEHOLDER_NAMES = ("", "null", "none", "unknown", "n a")

LETTERS_PER_TYPO = 6
"""Characters per allowed edit when matching names on the same number, up to two edits in total."""

MAX_NAME_COLLISION_PROBABILITY = 0.05
"""A name is rare if the expected number of other people with that name is at most this value."""


def resolve_identities(
    customers: DataFrame, sales_per_customer: DataFrame, across_phones: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the customers with their ``sales`` count and ``survivor_id``, and the
    (``id``, ``other_id``) pairs that share a rare name.

    Each person's survivor is chosen by, in priority order: values within the length limits, a
    well-formatted name, most sales, then oldest record. For non-survivors, ``matched_by`` is
    ``phone`` or, only when ``across_phones`` is enabled, ``rare_name``.
    """
    contact_columns = {
        "name": core_name("person_name"),
        "generation": generation("person_name"),
        "number": phone_number("phone"),
    }
    normalized = checkpoint(customers.withColumns(contact_columns))
    contacts = checkpoint(
        normalized.filter(
            ~F.col("name").isin(*PLACEHOLDER_NAMES) & F.isnotnull("number")
        )
        .groupBy(*contact_columns)
        .agg(F.min("customer_id").alias("node"))
    )
    typo_pairs, rare_name_pairs = run_concurrently(
        lambda: _typo_links(contacts), lambda: materialize(_cross_phone_links(contacts))
    )
    edges = typo_pairs.union(rare_name_pairs) if across_phones else typo_pairs

    records = lookup(normalized, contacts, list(contact_columns), "left")
    records = checkpoint(records.join(sales_per_customer, "customer_id", "left"))
    records = lookup(records, connected_components(edges), "node", "left").select(
        *CUSTOMERS.columns,
        F.zeroifnull("sales").alias("sales"),
        F.coalesce("component", "node", "customer_id").alias("person"),
        "number",
    )
    return _with_survivors(checkpoint(records)), rare_name_pairs


def resolve_customers(
    tables: Tables, layer: Layer, across_phones: bool = False
) -> None:
    """Publish the warehouses with one customer per person and sales remapped to the survivors.

    ``customer_persons`` retains the merged rows, so no phone is lost and merges can be audited.
    ``customer_candidates`` lists the remaining possible matches.
    """
    sales = {
        t.name: tables[t.name]
        for t, _ in get_child_references(CUSTOMERS, get_stored_table_specs(tables))
    }
    buyer_ids = union_all(df.select("customer_id") for df in sales.values())
    sales_counts = buyer_ids.groupBy("customer_id").agg(F.count("*").alias("sales"))
    is_survivor = F.col("customer_id") == F.col("survivor_id")
    with layer.transaction():
        persons, rare_name_pairs = resolve_identities(
            tables[CUSTOMERS.name], sales_counts, across_phones
        )
        persons = layer.replace(PERSONS, persons)
        id_maps = {"customer_id": materialize(persons.filter(~is_survivor))}
        remapped_sales = {
            name: remap_foreign_keys(df, id_maps).drop("changed")
            for name, df in sales.items()
        }
        survivors = persons.filter(is_survivor).select(CUSTOMERS.columns)
        id_maps["other_id"] = id_maps["customer_id"].withColumnRenamed(
            "customer_id", "other_id"
        )
        pairs = remap_foreign_keys(rare_name_pairs.toDF(*id_maps), id_maps).filter(
            "customer_id != other_id"
        )
        candidates = (
            pairs.select(F.least(*id_maps), F.greatest(*id_maps))
            .toDF(*id_maps)
            .distinct()
        )
        updated_tables = {
            **remapped_sales,
            CUSTOMERS.name: survivors,
            CANDIDATES: candidates,
        }
        layer.replace_all(
            merge_warehouse_tables(
                get_stored_table_specs(tables), tables, updated_tables
            )
        )


def _typo_links(contacts: DataFrame) -> DataFrame:
    """Return contact pairs with the same number and generation whose names differ by a typo."""
    blocked = contacts.withColumn("block", F.concat("number", "generation"))
    name_lengths = contacts.select(
        F.col("node").alias("id"), F.length("name").alias("length")
    )
    pairs = find_similar_pairs(blocked, "node", "block", "name").join(
        name_lengths, "id"
    )
    matches = pairs.filter(F.col("distance") * LETTERS_PER_TYPO <= F.col("length"))
    return matches.select("id", "other_id")


def _cross_phone_links(contacts: DataFrame) -> DataFrame:
    """Return pairs of contacts that are the only two with a rare full name.

    Assuming given names and surnames are independent, a name's expected frequency is the count of
    phone numbers with its surname times the fraction with its given name. The pair's own two numbers
    are excluded so that misspelled duplicates and family members don't inflate the estimate.
    """
    name_parts = contacts.filter(F.col("name").contains(" ")).withColumns(
        {
            "given": F.substring_index("name", " ", 1),
            "surname": F.substring_index("name", " ", -1),
        }
    )
    pairs = materialize(
        name_parts.groupBy("name", "generation", "given", "surname")
        .agg(
            F.min("node").alias("id"),
            F.max("node").alias("other_id"),
            F.count("*").alias("own"),
        )
        .filter(F.col("own") == 2)
    )
    pair_stats = pairs
    for part in ("given", "surname"):
        other_phone_count = (F.count_distinct("number") - 2).alias(f"with_{part}")
        pair_stats = lookup(
            pair_stats,
            name_parts.groupBy(part).agg(other_phone_count),
            part,
            keys_like=pairs,
        )
    total_phone_count = name_parts.select("number").distinct().count()
    expected_collisions = F.col("with_surname") * F.try_divide(
        "with_given", F.lit(total_phone_count)
    )
    return pair_stats.filter(
        expected_collisions <= MAX_NAME_COLLISION_PROBABILITY
    ).select("id", "other_id")


def _with_survivors(records: DataFrame) -> DataFrame:
    survivor = F.min_by(F.struct("customer_id", "number"), _survivor_sort_key()).alias(
        "best"
    )
    match_rule = F.when(F.col("number") == F.col("best.number"), "phone").otherwise(
        "rare_name"
    )
    return lookup(records, records.groupBy("person").agg(survivor), "person").select(
        *CUSTOMERS.columns,
        "sales",
        F.col("best.customer_id").alias("survivor_id"),
        F.when(F.col("customer_id") != F.col("best.customer_id"), match_rule).alias(
            "matched_by"
        ),
    )


def _survivor_sort_key() -> Column:
    name = F.col("person_name")
    length_violations = [
        stored_length(column) > limit for column, limit in CUSTOMERS.max_lengths.items()
    ]
    is_misformatted = (name != normalize_separators(name)) | name.isin(
        F.lower(name), F.upper(name)
    )
    return F.struct(
        F.greatest(*length_violations), is_misformatted, -F.col("sales"), "customer_id"
    )
