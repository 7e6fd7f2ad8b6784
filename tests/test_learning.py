"""Tests for holdout accuracy of the estimates, car text repair and origin resolution."""

import math

import pytest
from pyspark.sql import functions as F

from forecourt.plans.learning import car_texts, estimates, origins
from forecourt.sources.folder import TableFolder
from forecourt.tables import RAW_SALES
from tests.support import create_df, collect_sorted_rows

JOBS = [
    pytest.param(estimates.predict_prices, "price", "predicted_price", id="price"),
    pytest.param(
        estimates.estimate_consumptions, "gasoline_consumption", "estimate", id="fuel"
    ),
]


@pytest.mark.parametrize(("job", "target", "estimate"), JOBS)
def test_models_halve_baseline_error_without_holdout_leakage(
    spark, data_root, layer, job, target, estimate
):
    raw_df = TableFolder(spark, str(data_root / "sf0.001"))["raw_sales"]
    job(raw_df, layer)
    holdout_count, model_error, baseline_error = layer[estimates.ERRORS].first()
    assert holdout_count > 100
    assert model_error <= baseline_error / 2
    first_run = collect_sorted_rows(layer[estimates.ESTIMATES], "id", estimate)

    factor = F.when(F.col("sale_date") >= estimates.HOLDOUT_START, 7).otherwise(1)
    job(raw_df.withColumn(target, F.col(target) * factor).repartition(3), layer)
    assert collect_sorted_rows(layer[estimates.ESTIMATES], "id", estimate) == first_run


@pytest.mark.parametrize(("job", "target", "estimate"), JOBS)
@pytest.mark.parametrize(
    "with_history", [True, False], ids=["odd history", "no history"]
)
def test_estimates_are_finite_for_edge_case_sales(
    stored, layer, job, target, estimate, with_history
):
    train_df = stored["raw_sales"].filter(F.lit(with_history))
    holdout_df = stored["raw_sales"].withColumn(
        "sale_date", F.lit("9999-12-31").cast("date")
    )
    job(train_df.union(holdout_df), layer)
    predictions = [
        value for (value,) in collect_sorted_rows(layer[estimates.ESTIMATES], estimate)
    ]
    assert len(predictions) >= holdout_df.dropna(subset="auto").count()
    assert all(map(math.isfinite, predictions))
    assert min(predictions) > 0 if target == "price" else min(predictions) >= 0


CATALOGUE = [
    ("Alto", "Nova"),
    ("Alto", "Nova Sport"),
    ("Alto", "Grand Tour"),
    ("eVolt", "Model Z"),
    ("Red Rock", "Canyon"),
    ("Red Rock", "Mesa 4x4"),
    ("Red Rock", "Nova"),
]
COLORS = ["blue", "dark blue", "crème"]

# Synthetic corruption patterns for car text.
CORRUPTION_TEMPLATES = [
    " {brand}  {model} , {color} ",
    "{brand}\t{model},{color}",
    '{brand} {model} 19", {color}, showroom demo',
    "{brand}_ask_the_manager {model}, {color} with a scratch",
    "{brand} {model} {color}",
    "{brand} {model} " + "very " * 600 + "clean, {color}",
]


def test_repairs_corrupted_texts_and_preserves_valid_texts(spark, layer):
    texts, expected = [], {}
    for brand, model in CATALOGUE:
        for color in COLORS:
            valid_text = f"{brand} {model}, {color}"
            texts += [valid_text] * 100
            expected[valid_text] = (brand, model, color, "intact")
            corrupted = [
                template.format(brand=brand, model=model, color=color)
                for template in CORRUPTION_TEMPLATES
            ]
            for text in [*corrupted, valid_text.upper()]:
                texts.append(text)
                expected[text] = (brand, model, color, "repaired")
    incomplete = {
        "Red Rock, blue": ("Red Rock", None, "blue", "incomplete"),
        "Alto Nova": ("Alto", "Nova", None, "incomplete"),
        "": (None, None, None, "incomplete"),
        None: (None, None, None, "incomplete"),
    }
    unseen_car = {"Orbis 900, teal": ("Orbis", "900", "teal", "intact")}
    texts += [*incomplete, *unseen_car]
    expected |= incomplete | unseen_car

    records = [(n, text, *[None] * 7, "2022-01-01") for n, text in enumerate(texts)]
    car_texts.repair_car_texts(create_df(spark, RAW_SALES, records), layer)

    repairs = collect_sorted_rows(
        layer[car_texts.REPAIRS], "auto", "brand", "model", "color", "status"
    )
    assert {row[0]: row[1:] for row in repairs} == expected
    expected_texts = [
        text if text in incomplete else "{} {}, {}".format(*expected[text])
        for text in texts
    ]
    assert collect_sorted_rows(layer.reopen()["raw_sales"], "id", "auto") == list(
        enumerate(expected_texts)
    )


def test_preserves_rare_names_and_corrects_typos_in_skewed_data(spark, layer):
    eight_word_model = "A B C D E F G H"
    nine_word_model = "K L M N O P Q R S"
    valid_counts = {
        ("Alto", "Nova", "blue"): 3000,
        ("Alto", "Nova Sport", "blue"): 5,
        ("Alto", "Nova Grand Tour Sport", "blue"): 3,
        ("Alto", "Nova", "dark blue"): 15,
        ("Alto", "Novo", "blue"): 5,
        ("Alto", "X3", "blue"): 300,
        ("Alto", "X5", "blue"): 1,
        ("Alto", eight_word_model, "blue"): 300,
        ("Alto", nine_word_model, "blue"): 300,
        ("Red Rock", "Canyon", "blue"): 500,
        ("Red Rock", "Mesa", "blue"): 479,
        ("Volt", "Model Y", "blue"): 1,
        ("Volt", "Model Z", "blue"): 300,
    }
    # Synthetic corrupted texts, mapped to their expected repairs.
    corrupted = {
        "Atlo Nova, bleu": ("Alto", "Nova", "blue"),
        "Red Rock Canyn, blue": ("Red Rock", "Canyon", "blue"),
        f"Alto {eight_word_model} xx, blue": ("Alto", eight_word_model, "blue"),
        f"Alto {nine_word_model} xx, blue": ("Alto", nine_word_model, "blue"),
    }
    valid_texts = {parts: "{} {}, {}".format(*parts) for parts in valid_counts}
    texts = [
        valid_texts[parts]
        for parts, count in valid_counts.items()
        for _ in range(count)
    ] + [*corrupted]
    records = [(n, text, *[None] * 7, "2022-01-01") for n, text in enumerate(texts)]
    car_texts.repair_car_texts(create_df(spark, RAW_SALES, records), layer)

    expected = [(text, *parts, "intact") for parts, text in valid_texts.items()]
    expected += [(text, *parts, "repaired") for text, parts in corrupted.items()]
    repairs = collect_sorted_rows(
        layer[car_texts.REPAIRS], "auto", "brand", "model", "color", "status"
    )
    assert repairs == sorted(expected)


def test_origin_resolution_requires_clear_majority(spark, layer):
    raw_origins = {
        "Alto": ["Germany"] * 9 + ["Spain"],
        "Duo": ["Germany"] * 8 + ["Spain"],
        "Orbis": [None, "USA", "USA"],
        "Volt": [None],
        "Wisp": [None] * 10_000 + ["Spian"],
    }
    sales = [
        (f"{brand} One, red", origin)
        for brand in raw_origins
        for origin in raw_origins[brand]
    ]
    records = [
        (n, car, *[None] * 6, origin, "2022-01-01")
        for n, (car, origin) in enumerate(sales)
    ]
    origins.resolve_origins(create_df(spark, RAW_SALES, records), layer)

    expected_origins = (
        ["Germany"] * 10
        + raw_origins["Duo"]
        + ["USA"] * 3
        + [None]
        + raw_origins["Wisp"]
    )
    assert collect_sorted_rows(
        layer.reopen()["raw_sales"], "id", "brand_origin"
    ) == list(enumerate(expected_origins))
    assert collect_sorted_rows(layer[origins.ORIGIN_CHANGES].drop("id")) == [
        ("Alto", "Spain", "Germany"),
        ("Orbis", None, "USA"),
    ]
