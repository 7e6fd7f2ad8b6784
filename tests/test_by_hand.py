"""Test profiles, summaries and side outputs on synthetic rows against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from forecourt.catalog import QUERIES
from tests.support import (
    SAMPLE_SALES,
    make_line_records,
    collect_sorted_rows,
    make_staged_records,
    write_tables,
)

FEED = [
    '1,"Alto Nova, red",7,100,2022-01-01,Ann,1,10,Peru',
    '2,"Alto Nova, red",7,100,2022-01-01,Ann,1,10,Peru',
    '3,"Alto Nova, blue",null,200,2022-02-01,Ann,2,0.5,Peru',
    '4,"Volt Nova, white",7,100,2023-01-01,Bo,1,0,USA',
    '5,"Volt Z, red",7,null,2023-01-01,null,3,100,null',
]
DAY, LATER = date(2022, 1, 1), date(2023, 1, 1)
TABLES = {
    "raw_sales": make_staged_records(FEED),
    "csv_lines": make_line_records(
        {
            "f": [
                SAMPLE_SALES[0],
                '"open',
                "",
                SAMPLE_SALES[0],
                "null" + SAMPLE_SALES[0][1:],
            ]
        }
    ),
    "shop_colors": [(1, " red"), (2, " blue"), (3, None)],
    "shop_customers": [(1, "Ann", "1"), (2, "Ann", "2"), (3, "Bo", "3")],
    "snow_countries": [(1, "Peru")],
    "snow_brands": [(1, "Alto", 1), (2, "Volt", None)],
    "snow_models": [(1, "Nova", 1, 7), (2, "Z", 2, None)],
    "snow_sales": [
        (1, 1, 1, 1, "0.01", "2022-01-01", 0),
        (2, 2, 1, 1, None, "2023-01-01", 0),
        (3, 1, 1, 2, "0.02", None, 0),
        (4, 9, 1, 9, 5, "2022-01-01", 0),
    ],
    "bridge_brands": [
        (1, "Alto Nova", "Peru"),
        (2, "Alto Nova", None),
        (3, "Volt Z", None),
    ],
    "bridge_cars": [(1, 1, 7, 100), (2, 2, 7, 200), (3, 3, None, 300)],
    "bridge_sales": [(1, 1, 3, "2022-01-01", 10), (2, 9, None, "2023-01-01", 0)],
    "bridge_car_colors": [(1, 1), (1, 1), (1, 2), (2, 1), (3, 3), (3, 9)],
}
CENT, TWO_CENTS = Decimal("0.01"), Decimal("0.02")

EXPECTED = {
    "staging_profile": [
        ("auto", 5, 0, 0, 4, 16),
        ("brand_origin", 5, 1, 20, 2, 4),
        ("discount", 5, 0, 0, 4, None),
        ("gasoline_consumption", 5, 1, 20, 1, None),
        ("id", 5, 0, 0, 5, None),
        ("person_name", 5, 1, 20, 2, 3),
        ("phone", 5, 0, 0, 3, 1),
        ("price", 5, 1, 20, 2, None),
        ("sale_date", 5, 0, 0, 3, None),
    ],
    "dependency_check": [
        ("brand_to_origin", 2, 1, 2),
        ("label_to_consumption", 3, 1, 3),
        ("label_to_origin", 3, 0, 0),
        ("model_to_brand", 2, 1, 4),
        ("name_to_phone", 2, 1, 3),
        ("phone_to_name", 3, 1, 3),
        ("price_to_label", 2, 1, 3),
    ],
    "double_entered_sales": [(2, 1, 2)],
    "discount_unit_profile": [
        (2022, "fraction", 1, pytest.approx(100 / 3), 200),
        (2022, "percent", 2, pytest.approx(200 / 3), 200),
        (2023, "excessive", 1, 50, None),
        (2023, "zero", 1, 50, 100),
    ],
    "price_reading_comparison": [
        ("Alto", 2022, 3, Decimal("133.33"), Decimal("126.33"), 21),
        ("Volt", 2023, 1, 100, 100, 0),
    ],
    "snowflake_partial_match": [
        (1, 3, 2, 6),
        (2, 3, 2, 6),
        (3, 3, 1, 3),
        (4, 3, 2, 6),
        (5, 1, 0, 0),
    ],
    "bridge_partial_match": [
        (1, 2, 2, 4),
        (2, 2, 2, 4),
        (3, 1, 2, 2),
        (4, 2, 1, 2),
        (5, 0, 0, 0),
    ],
    "car_colors_partial_match": [
        ("Alto Nova", 7, 100, 1, 2, 3),
        ("Alto Nova", None, 200, 1, 1, 1),
        ("Volt Nova", 7, 100, 1, 2, 3),
    ],
    "hierarchy_sales_summary": [
        (0, None, None, None, 4, CENT, 5, Decimal("1.68")),
        (1, "Peru", None, None, 2, CENT, TWO_CENTS, TWO_CENTS),
        (1, None, None, None, 2, 5, 5, 5),
        (2, "Peru", "Alto", None, 2, CENT, TWO_CENTS, TWO_CENTS),
        (2, None, "Volt", None, 1, None, None, None),
        (2, None, None, None, 1, 5, 5, 5),
        (3, "Peru", "Alto", "Nova", 2, CENT, TWO_CENTS, TWO_CENTS),
        (3, None, "Volt", "Z", 1, None, None, None),
        (3, None, None, None, 1, 5, 5, 5),
    ],
    "customer_purchase_summary": [
        (1, "Ann", 2, CENT, DAY, LATER, "Alto"),
        (2, "Ann", 1, TWO_CENTS, None, None, "Alto"),
        (3, "Bo", 0, 0, None, None, None),
    ],
    "customer_car_counts": [("Ann", "Alto Nova", 2), ("Ann", "Volt Z", 1)],
    "label_color_range": [("Alto Nova", 2, 2, " blue, red")],
    "flatten_bridge": [
        (1, "Alto Nova", 7, 100, 90, DAY, "Bo", "3", 10, "Peru", 2022),
        (2, None, None, None, None, LATER, None, None, 0, None, 2023),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert collect_sorted_rows(QUERIES[name](spark, folder)) == EXPECTED[name]


def test_each_staged_row_is_accepted_or_quarantined_unchanged(spark, folder, layer):
    reasons = collect_sorted_rows(
        QUERIES["staging_quarantine"](spark, folder, layer.path)
    )
    assert reasons == [
        (4, "origin_conflict"),
        (5, "null_person_name,null_price,origin_conflict"),
    ]
    raw_rows = collect_sorted_rows(spark.read.parquet(f"{folder}/raw_sales.parquet"))
    published = layer.reopen()
    assert collect_sorted_rows(published["accepted"]) == raw_rows[:3]
    assert (
        collect_sorted_rows(published["snow_quarantine"].drop("reasons"))
        == raw_rows[3:]
    )


def test_bad_lines_are_written_with_raw_text(spark, folder, layer):
    QUERIES["csv_bad_lines"](spark, folder, layer.path)
    assert collect_sorted_rows(
        layer.reopen()["bad_lines"], "line_no", "reason", "line_text"
    ) == [
        (3, "quoting", '"open'),
        (4, "field_count", ""),
        (5, "repeated_id", SAMPLE_SALES[0]),
        (6, "null_id", "null" + SAMPLE_SALES[0][1:]),
    ]


def test_model_catalog_reports_excluded_rows(spark, folder, layer):
    models = collect_sorted_rows(QUERIES["model_catalog"](spark, folder, layer.path))
    assert models == [
        (1, 1, 1, "Alto", "Nova", 7, "Peru"),
        (2, 1, 1, "Alto", "Nova", None, "Peru"),
    ]
    assert collect_sorted_rows(layer.reopen()["left_out"]) == [
        ("Volt Nova, white", 7, "USA", "origin_conflict", 1),
        ("Volt Z, red", 7, None, "origin_conflict", 1),
    ]


def test_car_dimension_reports_excluded_rows(spark, folder, layer):
    assert collect_sorted_rows(QUERIES["car_dimension"](spark, folder, layer.path)) == [
        (1, 1, "Alto Nova", "Peru", 7, 100),
        (2, 1, "Alto Nova", "Peru", None, 200),
        (3, 2, "Volt Nova", "USA", 7, 100),
    ]
    assert collect_sorted_rows(layer.reopen()["left_out"]) == [
        ("Volt Z, red", 7, None, None, "null_price", 1)
    ]
