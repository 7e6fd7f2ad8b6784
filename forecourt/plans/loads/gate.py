"""Strict, all-or-nothing load: a warehouse is loaded only if every staged row passes validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.groups import stack
from forecourt.plans.loads import warehouse
from forecourt.plans.loads.designs import DESIGNS, WarehouseDesign
from forecourt.plans.loads.screening import ORIGIN_CONFLICT, get_violation_conditions
from forecourt.sources.layer import Layer

VALIDATION_RESULTS = "verdict"


def count_rule_violations(raw: DataFrame, design: WarehouseDesign) -> DataFrame:
    """Count the ``bad_rows`` per ``rule`` of the design; ``may_load`` is true if all are zero.

    Aggregating by brand and origin first lets the same scan also detect origin conflicts.
    """
    conditions = get_violation_conditions(design.rules)
    by_origin = (
        design.with_names(raw)
        .groupBy("brand_name", "brand_origin")
        .agg(
            F.count("*").alias("sales"),
            *(
                F.count_if(condition).alias(rule)
                for rule, condition in conditions.items()
            ),
        )
    )
    is_conflict = F.isnotnull("brand_name") & (F.count("*") > 1)
    by_brand = by_origin.groupBy("brand_name").agg(
        F.when(is_conflict, F.sum("sales")).alias(ORIGIN_CONFLICT),
        *(F.sum(rule).alias(rule) for rule in conditions),
    )
    rules = sorted(design.rules)
    return (
        by_brand.agg(*(F.zeroifnull(F.sum(rule)).alias(rule) for rule in rules))
        .withColumn("may_load", F.greatest(*rules) == 0)
        .unpivot("may_load", rules, "rule", "bad_rows")
        .select("rule", "bad_rows", "may_load")
    )


def load_if_valid(raw: DataFrame, layer: Layer) -> None:
    """Publish the validation results for both designs, and load each one that has no violations.

    Each warehouse is written to a subdirectory of the layer named after its design. A warehouse
    that fails validation is left unchanged.
    """
    counts = {
        name: count_rule_violations(raw, design) for name, design in DESIGNS.items()
    }
    with layer.transaction():
        validation_results = layer.replace(VALIDATION_RESULTS, stack("variant", counts))
    for name, design in DESIGNS.items():
        if validation_results.filter(F.col("variant") == name).first().may_load:
            warehouse.rebuild(raw, design, layer.child(name))
