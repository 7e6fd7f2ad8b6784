"""Streaming jobs that stage and normalise incoming sales."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.money import DiscountUnit
from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.groups import first_per_key
from forecourt.operators.joins import prefilter_by_keys
from forecourt.plans.ingest.records import split_valid_and_invalid
from forecourt.plans.ingest.staging import BAD_LINES, to_staging_rows
from forecourt.plans.loads.designs import SNOWFLAKE, WarehouseDesign
from forecourt.plans.loads.dimensions import CAR_KEY, COLOR_KEY
from forecourt.plans.loads.end_to_end import run_end_to_end
from forecourt.plans.loads.load import loading
from forecourt.plans.loads.screening import (
    ORIGIN_CONFLICT,
    find_conflicting_brands,
    with_bridge_names,
)
from forecourt.plans.reports.shared import REPORT_YEAR
from forecourt.sources.csv_files import stream_file_paths, read_csv_lines
from forecourt.sources.files import find_hidden_paths, literal_path
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import checkpoint
from forecourt.streaming.runner import StreamJob, deduplicate_stream
from forecourt.tables import RAW_SALES

BRAND_ORIGINS = "brand_origins"
"""Table of the distinct brand/origin pairs seen so far."""

ORIGIN_CONFLICTS = "origin_conflicts"
"""Table of the ``brand_origins`` rows for brands with more than one origin."""

CAR_COLORS = "car_colors"


def load_deliveries(
    spark: SparkSession,
    folder: str,
    design: WarehouseDesign,
    unit: DiscountUnit | None = None,
    year: int = REPORT_YEAR,
) -> StreamJob:
    """Run staging, the warehouse load and reports for each CSV file arriving under ``folder``.

    A hidden file does not trigger a batch; it is reported as rejected in the next one.
    """

    def apply_batch(batch_df: DataFrame, root: Layer) -> None:
        # The source caps the files per batch, which bounds the paths collected to the driver.
        if paths := [row.path for row in batch_df.collect()]:
            paths += find_hidden_paths(root.spark, str(folder))
            lines = read_csv_lines(root.spark, *map(literal_path, paths))
            run_end_to_end(lines, design, root, unit, year, incremental=True)

    return StreamJob(stream_file_paths(spark, folder), apply_batch)


def stage_lines(lines: DataFrame) -> StreamJob:
    """Stage CSV lines into ``raw_sales``, quarantining invalid lines in ``bad_lines``.

    Records are deduplicated by id, keeping the valid line with the lowest ``line_id``, which is
    stored with the record. Redeliveries are therefore ignored, and an earlier line that arrives
    late replaces the stored one.
    """

    def apply_batch(batch_df: DataFrame, layer: Layer) -> None:
        valid_records, bad_lines = split_valid_and_invalid(batch_df)
        run_concurrently(
            lambda: _upsert_earliest_records(valid_records.drop("file_name"), layer),
            lambda: layer.append(BAD_LINES, bad_lines),
        )

    return StreamJob(lines, apply_batch)


def load_snowflake(raw: DataFrame) -> StreamJob:
    """Incrementally load staged sales into a snowflake warehouse. Existing keys never change.

    Each batch's sales and dimension rows are published atomically. A brand can't be rejected
    retroactively, so it keeps its first origin and conflicts are logged in ``origin_conflicts``.
    Staged ids must be unique: a batch with a duplicate id fails the stream and publishes nothing.
    """

    def apply_batch(batch_df: DataFrame, layer: Layer) -> None:
        with loading(layer, SNOWFLAKE.tables) as load:
            sales = replace(SNOWFLAKE, rules=SNOWFLAKE.rules - {ORIGIN_CONFLICT}).tally(
                batch_df
            )
            sales_with_keys, _ = run_concurrently(
                lambda: SNOWFLAKE.add_dimensions(load, sales),
                lambda: _track_origins(sales.cars, layer),
            )
            load.add(
                SNOWFLAKE.sales, sales_with_keys.withColumn("sale_id", F.col("id"))
            )
            load.log(SNOWFLAKE.quarantine, sales.rejected)

    return StreamJob(raw, apply_batch)


def collect_car_colors(raw: DataFrame) -> StreamJob:
    """Append each distinct car/colour pair to ``car_colors`` when its first sale arrives."""
    pairs = with_bridge_names(raw.dropna(subset=["auto", "price"])).select(
        *CAR_KEY, *COLOR_KEY
    )

    def apply_batch(new_pairs: DataFrame, layer: Layer) -> None:
        layer.append(CAR_COLORS, new_pairs)

    return StreamJob(deduplicate_stream(pairs), apply_batch, "update", large_state=True)


def _upsert_earliest_records(records: DataFrame, layer: Layer) -> None:
    # A batch may contain exact duplicates of a line.
    earliest = to_staging_rows(
        first_per_key(records, ["id"], "line_id").distinct(), "line_id"
    )
    if RAW_SALES.name not in layer:
        layer.append(RAW_SALES.name, earliest)
        return
    stored = layer[RAW_SALES.name].select(
        "id", F.col("line_id").alias("stored_line_id")
    )
    joined = checkpoint(
        earliest.join(prefilter_by_keys(stored, records.select("id")), "id", "left")
    )
    layer.append(RAW_SALES.name, joined.filter(F.isnull("stored_line_id")))
    updates = joined.filter(F.col("line_id") < F.col("stored_line_id")).drop(
        "stored_line_id"
    )
    if not updates.isEmpty():
        layer.upsert(RAW_SALES.name, updates, RAW_SALES.key)


def _track_origins(sales: DataFrame, layer: Layer) -> None:
    origins = sales.select("brand_name", "brand_origin")
    if BRAND_ORIGINS in layer:
        origins = origins.unionByName(layer[BRAND_ORIGINS])
    origins = layer.replace(BRAND_ORIGINS, origins.distinct())
    layer.replace(
        ORIGIN_CONFLICTS,
        origins.join(find_conflicting_brands(origins), "brand_name", "left_semi"),
    )
