"""Reports and report helpers shared by both warehouse designs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import percent
from forecourt.functions.people import USA_PREFIX, dial_code
from forecourt.operators.groups import concat_sorted_values

REPORT_YEAR = 2022
"""Default year for the monthly reports."""


def sale_year() -> Column:
    """Return the calendar year of the sale, aliased as ``year``."""
    return F.year("sale_date").alias("year")


def sale_month() -> Column:
    """Return the month of the sale (1-12), aliased as ``month``."""
    return F.month("sale_date").alias("month")


def sold_in_year(year: int) -> Column:
    """Return a filter for sales in ``year``, using a date range for Parquet predicate pushdown."""
    return F.col("sale_date").between(date(year, 1, 1), date(year, 12, 31))


def sort_report(report: DataFrame, *columns: str) -> DataFrame:
    """Sort the report by ``columns`` in ascending order, nulls last."""
    return report.orderBy(*map(F.asc_nulls_last, columns))


def missing_consumption(models_or_cars: DataFrame) -> DataFrame:
    """Compute the percentage of rows with null fuel consumption, or null for empty input."""
    null_percent = percent(F.count_if(F.isnull("gasoline_consumption")), F.count("*"))
    return models_or_cars.agg(null_percent.alias("null_gasoline_consumption"))


def list_cars_by_person(purchases: DataFrame) -> DataFrame:
    """Concatenate each person's cars into a sorted ``cars`` string, ordered by ``person``."""
    return concat_sorted_values(purchases, "person", "car", ", ").withColumnRenamed(
        "car", "cars"
    )


def count_cars_by_person(purchases: DataFrame) -> DataFrame:
    """Count purchases per person and car, for fleets too large for ``list_cars_by_person``."""
    return purchases.groupBy("person", "car").agg(F.count("*").alias("purchases"))


def customers_by_prefix(customers: DataFrame, prefix: str = USA_PREFIX) -> DataFrame:
    """Count customer rows whose phone number, as stored, starts with ``prefix``."""
    matching = customers.filter(F.col("phone").startswith(prefix))
    return matching.agg(F.count("*").alias("persons_from_usa"))


def customers_by_dial_code(customers: DataFrame) -> DataFrame:
    """Count customers, distinct phones and customers with a literal ``+1`` prefix per dial code."""
    phone_counts = customers.groupBy("phone").count()
    usa_prefix_count = F.when(
        F.col("phone").startswith(USA_PREFIX), F.col("count")
    ).otherwise(0)
    return phone_counts.groupBy(dial_code("phone").alias("dial_code")).agg(
        F.sum("count").alias("customers"),
        F.count("phone").alias("phones"),
        F.sum(usa_prefix_count).alias("plus_one_customers"),
    )
