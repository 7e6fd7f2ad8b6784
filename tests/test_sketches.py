"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from forecourt.plans.profiling import queries, sketches
from forecourt.plans.profiling.expected_sql import (
    EXACT_BUYERS,
    EXACT_DIMENSION_SIZES,
    EXACT_VALUE_COUNTS,
    SORTED_PRICES,
)
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import collect_sorted_rows, run_sql, write_tables


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request, data_root, tmp_path):
    if request.param == "generated":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path, EDGE_CASE_TABLES if request.param == "awkward" else {}
    )


def index_by_key(rows):
    return {tuple(row[:-1]): row[-1] for row in rows}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.approx_dimension_sizes, EXACT_DIMENSION_SIZES),
        (queries.approx_buyers_by_brand_year, EXACT_BUYERS),
    ],
    ids=["dimensions", "buyers"],
)
def test_distinct_counts_are_within_five_percent(spark, folder, query, sql):
    exact_counts = index_by_key(run_sql(sql, folder)[1])
    assert index_by_key(query(spark, folder).collect()) == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, folder):
    prices_by_origin = dict(run_sql(SORTED_PRICES, folder)[1])
    estimates = queries.approx_origin_price_quantiles(spark, folder).collect()
    assert len(estimates) == len(prices_by_origin)
    for origin, sale_count, *quantiles in estimates:
        prices = prices_by_origin[origin]
        assert sale_count == len(prices)
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.01 * sale_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= probability * sale_count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark):
    price = Decimal("98765432109876.5431")
    raw_df = spark.createDataFrame(
        [(None, price)], "brand_origin string, price decimal(18,4)"
    )
    assert collect_sorted_rows(sketches.estimate_origin_price_quantiles(raw_df)) == [
        (None, 1, price, price, price)
    ]


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, folder):
    exact_counts = index_by_key(run_sql(EXACT_VALUE_COUNTS, folder)[1])
    total = sum(count for (field, _), count in exact_counts.items() if field == "phone")
    approx_counts = index_by_key(
        queries.approx_heavy_match_keys(spark, folder).collect()
    )

    def get_frequent_keys(min_support):
        return {
            key
            for key, count in exact_counts.items()
            if count >= min_support * total and None not in key
        }

    assert get_frequent_keys(0.01) <= approx_counts.keys() <= get_frequent_keys(0.005)
    assert approx_counts == pytest.approx(
        {key: exact_counts[key] for key in approx_counts}, abs=0.005 * total
    )
