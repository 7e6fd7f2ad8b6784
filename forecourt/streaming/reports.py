"""Streaming sales reports. Each job maintains its result in the ``report`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.car_text import label_of
from forecourt.functions.money import DiscountUnit, divide_to_cents, percent
from forecourt.operators.constraints import any_null
from forecourt.operators.joins import lookup, prefilter_by_keys
from forecourt.plans.reports import snowflake
from forecourt.plans.reports.bridge import MEAN_NET_PRICE
from forecourt.plans.reports.shared import sale_month, sale_year
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import materialize
from forecourt.streaming.runner import StreamJob, deduplicate_stream
from forecourt.tables import Tables

REPORT = "report"

LATENESS_THRESHOLD_DAYS = 7
REQUIRED_COLUMNS = ["auto", "price", "sale_date", "person_name", "phone"]


def brand_year_price(sales: DataFrame, tables: Tables) -> StreamJob:
    """Report the snowflake sales count and min, max and mean price per brand and year.

    The state holds one aggregate row per model and year; only those rows are joined to brands.
    """
    totals = snowflake.model_year_totals(
        sales.dropna(subset=["model_id", "price", "sale_date"])
    )

    def apply_batch(batch_df: DataFrame, layer: Layer) -> None:
        layer.replace(REPORT, snowflake.brand_year_metrics(batch_df, tables))

    return StreamJob(totals, apply_batch, "complete")


def monthly_price(sales: DataFrame, cars: DataFrame, unit: DiscountUnit) -> StreamJob:
    """Report the count and mean discounted price of deduplicated bridge sales per month.

    The report stores a running count and sum for each mean, so batches update it incrementally.
    """

    def apply_batch(new_sales: DataFrame, layer: Layer) -> None:
        new_sales = materialize(new_sales.select("car_id", "sale_date", "discount"))
        sold_cars = prefilter_by_keys(
            cars.select("car_id", "price"), new_sales.select("car_id")
        )
        scaled_price = F.col("price") * (unit.whole - F.col("discount"))
        totals = lookup(new_sales, sold_cars, "car_id").select(
            sale_year(),
            sale_month(),
            F.lit(1).alias("sales"),
            scaled_price.isNotNull().cast("int").alias("priced_sales"),
            scaled_price.alias("scaled_price_sum"),
        )
        if REPORT in layer:
            totals = totals.unionByName(layer[REPORT].drop("price_avg"))
        mean_price = divide_to_cents(
            F.sum("scaled_price_sum"), F.sum("priced_sales") * unit.whole
        )
        report = totals.groupBy("year", "month").agg(
            *(
                F.sum(name).alias(name)
                for name in ("sales", "priced_sales", "scaled_price_sum")
            ),
            mean_price.cast(MEAN_NET_PRICE).alias("price_avg"),
        )
        layer.replace(REPORT, report)

    valid_sales = sales.dropna(subset=["car_id", "sale_date"])
    return StreamJob(
        deduplicate_stream(valid_sales), apply_batch, "update", large_state=True
    )


def customer_cars(raw: DataFrame) -> StreamJob:
    """Report each customer's purchase count, distinct car labels and latest sale date.

    State per customer is bounded by the catalogue size rather than the number of purchases.
    Each batch upserts only the customers that changed.
    """
    customer_key = ["person_name", "phone"]
    customer_metrics = (
        raw.dropna(subset=["auto", *customer_key])
        .groupBy(customer_key)
        .agg(
            F.count("*").alias("purchases"),
            F.array_join(F.sort_array(F.collect_set(label_of("auto"))), ", ").alias(
                "cars"
            ),
            F.max("sale_date").alias("last_sale"),
        )
    )

    def apply_batch(changed_customers: DataFrame, layer: Layer) -> None:
        layer.upsert(REPORT, changed_customers, customer_key)

    return StreamJob(customer_metrics, apply_batch, "update", large_state=True)


def feed_health(raw: DataFrame) -> StreamJob:
    """Report total, incomplete and late rows and the fuel consumption null rate per load date."""
    load_date = F.to_date("loaded_at")
    null_consumption_count = F.count_if(F.isnull("gasoline_consumption"))
    daily_metrics = raw.groupBy(load_date.alias("load_date")).agg(
        F.count("*").alias("staged_rows"),
        F.count_if(any_null(REQUIRED_COLUMNS)).alias("incomplete_rows"),
        F.count_if(F.datediff(load_date, "sale_date") > LATENESS_THRESHOLD_DAYS).alias(
            "late_rows"
        ),
        percent(null_consumption_count, F.count("*")).alias(
            "missing_consumption_percent"
        ),
    )

    def apply_batch(batch_df: DataFrame, layer: Layer) -> None:
        layer.replace(REPORT, batch_df)

    return StreamJob(daily_metrics, apply_batch, "complete")
