"""End-to-end tests that load six sales from CSV and check reports against hand-calculated values."""

from decimal import Decimal

import pytest

from forecourt import cli
from forecourt.catalog import QUERIES
from forecourt.errors import ConstraintViolation
from forecourt.plans.loads import end_to_end, warehouse
from forecourt.plans.loads.designs import BRIDGE, SNOWFLAKE
from forecourt.sources.layer import Layer
from tests.support import (
    HEADER,
    SAMPLE_SALES,
    Crash,
    backdate,
    crash,
    create_csv_lines_df,
    collect_sorted_rows,
    settings,
    staged,
)

EXPECTED_CAR_LISTS = [
    ("Ann Lee", "Alto Nova, Alto Nova"),
    ("Bo Kim", "Alto Grand Tour, Volt Model Z"),
    ("Cy Roy", "Volt Model Z"),
    ("Di Fox", "Orbis 900"),
]


def prices(*rows):
    return [(*row[:-1], Decimal(row[-1])) for row in rows]


@pytest.fixture(scope="module")
def snowflake_output(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("snowflake")
    (base_dir / "cars.csv").write_text("\n".join([HEADER, *SAMPLE_SALES]))
    output_path = str(base_dir / "out")
    cli.main(
        [
            "run",
            "snowflake",
            str(base_dir / "cars.csv"),
            output_path,
            "--discounts",
            "percent",
        ]
    )
    return Layer(spark, output_path)


def test_snowflake_tables(snowflake_output):
    warehouse_layer = snowflake_output.child(end_to_end.WAREHOUSE_LAYER)
    assert collect_sorted_rows(warehouse_layer["snow_countries"]) == [
        (1, "Germany"),
        (2, "USA"),
        (3, None),
    ]
    assert collect_sorted_rows(warehouse_layer["snow_brands"]) == [
        (1, "Alto", 1),
        (2, "Orbis", None),
        (3, "Volt", 2),
    ]
    assert collect_sorted_rows(warehouse_layer["shop_colors"]) == [
        (1, " blue"),
        (2, " red"),
        (3, " white"),
    ]
    expected_counts = {
        "snow_models": 4,
        "shop_customers": 4,
        "snow_sales": 6,
        "snow_quarantine": 0,
    }
    assert {
        name: warehouse_layer[name].count() for name in expected_counts
    } == expected_counts


def test_snowflake_reports(snowflake_output):
    reports = snowflake_output.child(end_to_end.REPORT_LAYER)
    assert collect_sorted_rows(reports["missing_consumption"]) == [(25,)]
    assert collect_sorted_rows(reports["brand_year_price"]) == prices(
        ("Alto", 2021, "8100"),
        ("Alto", 2022, "15000.01"),
        ("Orbis", 2022, "50000"),
        ("Volt", 2022, "32000"),
        ("Volt", 2023, "39900"),
    )
    assert collect_sorted_rows(reports["monthly_price"]) == prices(
        (1, 2022, "15000.01"), (6, 2022, "50000"), (12, 2022, "32000")
    )
    assert collect_sorted_rows(reports["customer_cars"]) == EXPECTED_CAR_LISTS
    assert collect_sorted_rows(reports["origin_price_range"]) == [
        ("Germany", 20000.01, 9000, 0),
        ("USA", 42000, 40000, 0),
    ]
    assert collect_sorted_rows(reports["customers_by_prefix"]) == [(2,)]


def test_queries_and_sql_run_on_published_warehouse(
    spark, snowflake_output, tmp_path, capsys
):
    warehouse_path = snowflake_output.child(end_to_end.WAREHOUSE_LAYER).path
    cli.main(
        [
            "query",
            "snowflake_origin_price_range",
            warehouse_path,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert collect_sorted_rows(saved_df) == [
        ("Germany", 20000.01, 10000),
        ("USA", None, None),
    ]

    cli.main(["sql", warehouse_path, "SELECT sum(price) FROM snow_sales"])
    assert "160000.0100" in capsys.readouterr().out


def test_cli_validates_and_applies_query_options(spark, snowflake_output, tmp_path):
    warehouse_path = snowflake_output.child(end_to_end.WAREHOUSE_LAYER).path
    command = [
        "query",
        "snowflake_monthly_price",
        warehouse_path,
        "--save",
        str(tmp_path / "saved"),
    ]
    for invalid_option, expected_error in {
        "year=soon": "a value like 2022",
        "month=3": "no option",
    }.items():
        with pytest.raises(SystemExit, match=expected_error):
            cli.main([*command, "--set", invalid_option])
    cli.main([*command, "--set", "year=2021"])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "saved"))) == [
        (12, 2021, 8100)
    ]


def test_ad_hoc_sql_on_output_schemas_matches_report(spark, snowflake_output, tmp_path):
    statement = """
        SELECT brand_name, year(sale_date), round(avg(price), 2)
        FROM car_shop.sales
        JOIN car_shop.models USING (model_id)
        JOIN car_shop.brands USING (brand_id)
        WHERE sale_id IN (SELECT id FROM raw_data.sales)
        GROUP BY ALL
    """
    cli.main(
        ["sql", snowflake_output.path, statement, "--save", str(tmp_path / "saved")]
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert (
        collect_sorted_rows(saved_df)
        == collect_sorted_rows(spark.table("reports.brand_year_price"))
        != []
    )


def test_audit_detects_warehouse_design(spark, snowflake_output):
    staging_layer, warehouse_layer, _ = map(snowflake_output.child, end_to_end.LAYERS)
    assert QUERIES["audit_foreign_keys"](spark, warehouse_layer.path).isEmpty()
    with pytest.raises(SystemExit, match="A warehouse needs"):
        cli.main(["query", "audit_foreign_keys", staging_layer.path])


def test_rebuild_fails_if_other_tables_reference_existing_keys(spark, snowflake_output):
    warehouse_layer = snowflake_output.child(end_to_end.WAREHOUSE_LAYER)
    with pytest.raises(ConstraintViolation, match="snow_sales"):
        warehouse.rebuild(staged(spark, SAMPLE_SALES[3:]), BRIDGE, warehouse_layer)


def test_incremental_run_appends_new_sales_and_preserves_keys(spark, layer):
    def run_incremental(lines):
        lines_df = create_csv_lines_df(spark, {"cars.csv": lines})
        reports = end_to_end.run_end_to_end(lines_df, BRIDGE, layer, incremental=True)
        return reports, collect_sorted_rows(
            layer.child(end_to_end.WAREHOUSE_LAYER)["shop_customers"]
        )

    _, initial_customers = run_incremental(SAMPLE_SALES[3:])
    # The second run's session time zone is hours behind; its rows must still be loaded.
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        reports, all_customers = run_incremental(SAMPLE_SALES[:4])
    assert all_customers == [*initial_customers, (4, "Ann Lee", "+1-555-0101")]
    assert collect_sorted_rows(reports["customer_cars"]) == EXPECTED_CAR_LISTS


@pytest.mark.parametrize(
    "rewrite", [None, Layer.compact, lambda layer: layer.replace_all(dict(layer))]
)
def test_origin_conflict_is_quarantined_regardless_of_staging_layout(
    spark, layer, rewrite
):
    def run_incremental(lines):
        end_to_end.run_end_to_end(
            create_csv_lines_df(spark, {"f": lines}), SNOWFLAKE, layer, incremental=True
        )

    run_incremental(SAMPLE_SALES[:1])
    staging_layer = layer.child(end_to_end.STAGING_LAYER)
    with staging_layer.transaction():
        staging_layer.append("raw_sales", staged(spark, SAMPLE_SALES[3:4]))
        if rewrite:
            rewrite(staging_layer)
    run_incremental([SAMPLE_SALES[1].replace("Germany", "Spain")])

    warehouse_layer = layer.child(end_to_end.WAREHOUSE_LAYER)
    assert collect_sorted_rows(
        warehouse.sales_with_staged_ids(warehouse_layer, SNOWFLAKE), "id"
    ) == [(1,), (4,)]
    assert collect_sorted_rows(
        warehouse_layer[SNOWFLAKE.quarantine], "id", "reasons"
    ) == [(2, "origin_conflict")]


def test_watch_reads_each_file_once(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    output_path = str(tmp_path / "out")
    (input_dir / "backfill").mkdir(parents=True)

    def write_and_ingest(files, age_years=0):
        for name, lines in files.items():
            (input_dir / name).write_text("\n".join([HEADER, *lines]))
            backdate(input_dir / name, age_years)
        cli.main(["watch", "snowflake", str(input_dir), output_path])

    write_and_ingest(
        {"day [1].csv": SAMPLE_SALES[:4], "torn.csv": [SAMPLE_SALES[4][:9]]}
    )
    # If the first file were read again, it would now be rejected too.
    write_and_ingest(
        {
            "day [1].csv": ["emptied"],
            "backfill/day [2].csv": SAMPLE_SALES[3:],
            "_x.csv": [],
        },
        1,
    )

    assert (
        "6 staged, 6 loaded, 0 in quarantine, 2 rejected file(s)"
        in capsys.readouterr().out
    )
    reports = Layer(spark, output_path).child(end_to_end.REPORT_LAYER)
    assert collect_sorted_rows(reports["customer_cars"]) == EXPECTED_CAR_LISTS


def test_list_prints_one_line_per_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_bridge_run_resumes_after_crash(spark, layer, monkeypatch):
    lines_df = create_csv_lines_df(spark, {"cars.csv": SAMPLE_SALES})
    original_replace_all = Layer.replace_all

    def crash_while_writing_reports(self, tables):
        original_replace_all(self, tables)
        if "brand_year_price" in tables:
            crash()

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Layer, "replace_all", crash_while_writing_reports)
        end_to_end.run_end_to_end(lines_df, BRIDGE, layer)
    assert not layer.child(end_to_end.REPORT_LAYER)

    # The warehouse was published before the crash, so the second run must not rebuild it.
    monkeypatch.setattr(warehouse, "rebuild", crash)
    reports = end_to_end.run_end_to_end(lines_df, BRIDGE, layer)

    warehouse_layer = layer.child(end_to_end.WAREHOUSE_LAYER)
    assert layer.child(end_to_end.STAGING_LAYER)["raw_sales"].count() == 6
    assert [warehouse_layer[table.name].count() for table in BRIDGE.tables] == [
        4,
        6,
        3,
        4,
        6,
        6,
    ]
    assert collect_sorted_rows(reports["missing_consumption"]) == [
        (pytest.approx(100 / 3),)
    ]
    assert collect_sorted_rows(reports["brand_year_price"]) == prices(
        ("Alto Grand Tour", 2022, "20000.01"),
        ("Alto Nova", 2021, "7290"),
        ("Alto Nova", 2022, "10000"),
        ("Orbis 900", 2022, "50000"),
        ("Volt Model Z", 2022, "25600"),
        ("Volt Model Z", 2023, "37905"),
    )
    assert collect_sorted_rows(reports["monthly_price"]) == prices(
        (1, 2022, "15000.01"), (6, 2022, "50000"), (12, 2022, "25600")
    )
    assert collect_sorted_rows(reports["customer_cars"]) == EXPECTED_CAR_LISTS
    assert collect_sorted_rows(reports["origin_price_range"]) == [
        ("Germany", Decimal("20000.01"), 8100),
        ("USA", 39900, 32000),
        (None, 50000, 50000),
    ]
