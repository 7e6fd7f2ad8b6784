"""Tests for column expressions. All names and phone numbers are synthetic."""

import itertools
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from forecourt.functions import car_text, money, people
from forecourt.functions.money import DiscountUnit
from forecourt.functions.text import fingerprint


def evaluate_expressions(spark, inputs, *expressions):
    input_df = spark.createDataFrame([(text,) for text in inputs], "text string")
    result_df = input_df.select(
        "text", *(expression("text") for expression in expressions)
    )
    return {
        text: tuple(values) if len(values) > 1 else values[0]
        for text, *values in result_df.collect()
    }


def round_to_cents(value: Fraction) -> Fraction:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Fraction(cents if value >= 0 else -cents, 100)


def test_car_text_is_split_without_trimming(spark):
    expected = {
        "Alto Grand Tour, red": ("Alto", "Grand Tour", "Alto Grand Tour", " red"),
        "Alto Nova": ("Alto", "Alto Nova", "Alto Nova", ""),
        "Alto  Nova ,red, demo": ("Alto", "Nova ", "Alto  Nova ", "red"),
        " Alto Nova, red": ("", " Alto Nova, red", " Alto Nova", " red"),
        "Alto\tNova, red": ("Alto\tNova,", "Nova", "Alto\tNova", " red"),
        "🚗 $1, é\n": ("🚗", "$1", "🚗 $1", " é\n"),
        "": ("", "", "", ""),
        None: (None, None, None, None),
    }
    expressions = (
        car_text.brand_of,
        car_text.model_of,
        car_text.label_of,
        car_text.color_of,
    )
    assert evaluate_expressions(spark, expected, *expressions) == expected


def test_model_and_color_match_reference_for_all_short_strings(spark):
    def parse_reference(text):
        match = re.match(r"(?s)\S+\s+(.+?),", text)
        return match[1] if match else text, [*text.split(","), ""][1], bool(match)

    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("a ,\n", repeat=length)
    ]
    expressions = car_text.model_of, car_text.color_of, car_text.is_well_formed
    assert evaluate_expressions(spark, texts, *expressions) == {
        text: parse_reference(text) for text in texts
    }


def test_mean_avoids_double_rounding_at_any_row_count(spark):
    cases = [
        (Decimal("30000.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("4999.9999"), 1_000_000),
        (Decimal("4999999999.9999"), 10**12),
        (Decimal("-4999999999.9999"), 10**12),
        (Decimal("5000000000"), 10**12),
        (Decimal("9" * 24), 7),
    ]
    totals_df = spark.createDataFrame(
        [*cases, (None, 0)], "total decimal(38,4), n bigint"
    )
    means = totals_df.select(
        money.divide_to_cents(F.col("total"), F.col("n"))
    ).collect()
    assert [mean for (mean,) in means] == [
        round_to_cents(Fraction(total) / n) for total, n in cases
    ] + [None]


@pytest.mark.parametrize("unit", DiscountUnit)
def test_discounts_match_exact_arithmetic(spark, unit):
    rng = random.Random(1)

    def random_decimal(precision):
        return Decimal(rng.randrange(1 - 10**precision, 10**precision)).scaleb(-4)

    cases = [
        (random_decimal(p), random_decimal(d))
        for p in (3, 9, 18)
        for d in (4, 6, 18)
        for _ in range(40)
    ]
    cases += [(Decimal("0.005"), Decimal(0)), (Decimal(7), Decimal(unit.whole))]
    # Rounding boundary: reversing this as a percent discount gives just under half a cent.
    cases += [(Decimal(500_000_000), Decimal("-9999999999900.0001"))]
    sales_df = spark.createDataFrame(
        cases, "price decimal(18,4), discount decimal(18,4)"
    )
    args = F.col("price"), F.col("discount"), unit
    result_df = sales_df.select(
        money.net_price(*args), money.list_price_in_cents(*args)
    )
    for (price, discount), (net_price, list_price) in zip(
        cases, result_df.collect(), strict=True
    ):
        price_factor = 1 - Fraction(discount) / unit.whole
        assert net_price == round_to_cents(Fraction(price) * price_factor)
        assert list_price == (
            round_to_cents(Fraction(price) / price_factor) if price_factor > 0 else None
        )


def test_extracts_dial_code_and_phone_number(spark):
    expected = {
        "+1-202-555-0101x77": ("1", "2025550101"),
        "  0049 (202) 555.0101": ("49", "2025550101"),
        "+12025550101": (None, "2025550101"),
        "555-0101x12345": (None, None),
        "+1": (None, None),
        "٢٠٢٥٥٥٠١٠١": (None, None),
        None: (None, None),
    }
    assert (
        evaluate_expressions(spark, expected, people.dial_code, people.phone_number)
        == expected
    )


def test_core_name_normalizes_name_variants(spark):
    expected = {
        'Dr. LÉE, Ann "Annie"': ("ann lee", ""),
        "  ann   lée 🚗": ("ann lee", ""),
        "Ann O'Lee, Jr.": ("ann olee", "jr"),
        "Drew Msiska": ("drew msiska", ""),
        "Анна Ли": ("анна ли", ""),
        None: (None, None),
    }
    assert (
        evaluate_expressions(spark, expected, people.core_name, people.generation)
        == expected
    )


def test_fingerprint_distinguishes_null_positions(spark):
    pairs_df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", "")], "x string, y string"
    )
    assert pairs_df.select(fingerprint("x", "y")).distinct().count() == 3
