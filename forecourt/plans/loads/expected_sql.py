"""DuckDB reference SQL for the loads, used as the expected results in tests."""

from forecourt.plans.ingest.expected_sql import FEED_COLUMNS, PARSED_LINES, STAGED_FILES
from forecourt.plans.reports.expected_sql import (
    MEAN_NET_PRICE,
    MEAN_PRICE,
    WIDE_PRICE,
    YEAR,
)

_CAR_TEXT_PATTERN = r"(?s)^[^\s\v]+[\s\v]+(.+?),.*$"

BRAND = "split_part(auto, ' ', 1)"
LABEL = "split_part(auto, ',', 1)"
COLOR = "if(auto IS NULL, NULL, split_part(auto, ',', 2))"
MODEL = f"coalesce(nullif(regexp_extract(auto, '{_CAR_TEXT_PATTERN}', 1), ''), auto)"


def validated_rows_sql(source: str, brand: str, model: str) -> str:
    """Build SQL that adds the parsed car names and violated rules (``broken``) to ``source``."""
    return f"""
    SELECT *, list_sort(list_filter([
        if(auto IS NULL, 'null_auto', NULL),
        if(price IS NULL, 'null_price', NULL),
        if(sale_date IS NULL, 'null_sale_date', NULL),
        if(person_name IS NULL, 'null_person_name', NULL),
        if(phone IS NULL, 'null_phone', NULL),
        if(length(rtrim(color_name, ' ')) > 30, 'long_color', NULL),
        if(length(rtrim(person_name, ' ')) > 100, 'long_person_name', NULL),
        if(length(rtrim(brand_name, ' ')) > 50, 'long_brand', NULL),
        if(length(rtrim(model_name, ' ')) > 50, 'long_model', NULL),
        if(length(rtrim(phone, ' ')) > 50, 'long_phone', NULL),
        if(length(rtrim(brand_origin, ' ')) > 50, 'long_origin', NULL),
        if(abs(discount) >= 99999999.995, 'discount_overflow', NULL),
        if(auto IS NOT NULL AND origins > 1, 'origin_conflict', NULL)
    ], lambda reason: reason IS NOT NULL)) AS broken
    FROM (
        SELECT *, count(DISTINCT [brand_origin]) OVER (PARTITION BY brand_name) AS origins
        FROM (
            SELECT *, if(auto IS NULL, NULL, {brand}) AS brand_name, {model} AS model_name,
                   {COLOR} AS color_name
            FROM {source}
        )
    )
    """


def accepted(source: str, brand: str, model: str, tolerated: str = "") -> str:
    """Build SQL for the rows that violate no rule other than ``tolerated``, ready to load."""
    return f"""
    SELECT * REPLACE (TRY_CAST(round(discount, 2) AS DECIMAL(10, 2)) AS discount)
    FROM ({validated_rows_sql(source, brand, model)})
    WHERE broken IN ([], ['{tolerated}'])
    """


_NO_MODEL = "''"
_SNOWFLAKE_SALES = accepted("raw_sales", BRAND, MODEL)
_BRIDGE_SALES = accepted("raw_sales", LABEL, _NO_MODEL)

_COUNTRY_ID = (
    "if(brand_origin IS NULL, NULL, dense_rank() OVER (ORDER BY brand_origin))"
)
_BRAND_ID = "dense_rank() OVER (ORDER BY brand_name)"
_CAR_ID = "dense_rank() OVER (ORDER BY brand_name, gasoline_consumption, price)"
MODEL_ID = "dense_rank() OVER (ORDER BY brand_name, model_name, gasoline_consumption)"
COLOR_ID = "dense_rank() OVER (ORDER BY color_name)"
CUSTOMER_ID = "dense_rank() OVER (ORDER BY person_name, phone)"

SNOWFLAKE_END_TO_END = f"""
WITH {STAGED_FILES}
SELECT brand_name, {YEAR}, {MEAN_PRICE} AS price_avg
FROM ({accepted("staged", BRAND, MODEL)})
GROUP BY 1, 2 ORDER BY 1, 2
"""

BRIDGE_END_TO_END = f"""
WITH {STAGED_FILES}
SELECT brand_name, {YEAR}, {MEAN_NET_PRICE} AS price_avg
FROM ({accepted("staged", LABEL, _NO_MODEL)})
GROUP BY 1, 2 ORDER BY 1, 2
"""

SNOWFLAKE_LOAD = f"""
SELECT id AS sale_id, {_COUNTRY_ID} AS country_id, {_BRAND_ID} AS brand_id, {MODEL_ID} AS model_id,
       {COLOR_ID} AS color_id, {CUSTOMER_ID} AS customer_id, brand_origin AS country_name,
       brand_name, model_name, gasoline_consumption, color_name, person_name, phone,
       price, sale_date, discount
FROM ({_SNOWFLAKE_SALES})
"""

BRIDGE_LOAD = f"""
SELECT id AS sale_id, {_BRAND_ID} AS brand_id, {_CAR_ID} AS car_id, {CUSTOMER_ID} AS customer_id,
       brand_name, brand_origin AS origin, gasoline_consumption, price,
       count(DISTINCT color_name) OVER (PARTITION BY brand_name, gasoline_consumption, price)
           AS color_count,
       person_name, phone, sale_date, discount
FROM ({_BRIDGE_SALES})
"""


def _assign_keys_sql(
    sales: str, dimension: str, grain: str, existing: str, key_tables: list[str]
) -> str:
    """Build SQL that adds an existing or new surrogate key, and an is-new flag, to ``sales``."""
    key = f"{dimension}_id"
    used_keys = " UNION ALL ".join(f"SELECT {key} FROM {table}" for table in key_tables)
    return f"""
    SELECT s.*, known.id IS NULL AS new_{dimension},
           coalesce(
               known.id,
               (SELECT coalesce(max({key}), 0) FROM ({used_keys}))
                   + dense_rank() OVER (PARTITION BY known.id IS NULL ORDER BY {grain})
           ) AS {key}
    FROM {sales} s
    LEFT JOIN (SELECT row({grain}) AS grain, min({key}) AS id FROM {existing} GROUP BY 1) known
        ON known.grain IS NOT DISTINCT FROM row({grain})
    """


def _next_sale_id_sql(table: str) -> str:
    """Build SQL for sale ids that continue from the maximum in ``table``, in staged id order."""
    return f"(SELECT coalesce(max(sale_id), 0) FROM {table}) + row_number() OVER (ORDER BY id)"


_MODEL_GRAIN = "brand_name, model_name, gasoline_consumption"
_CAR_GRAIN = "brand_name, gasoline_consumption, price"
_CUSTOMER_GRAIN = "person_name, phone"
_MODELS_WITH_BRANDS = "snow_models JOIN snow_brands USING (brand_id)"
_CARS_WITH_BRANDS = "bridge_cars JOIN bridge_brands USING (brand_id)"
_CAR_ID_TABLES = ["bridge_cars", "bridge_sales", "bridge_car_colors"]

SNOWFLAKE_APPEND = f"""
WITH a AS ({_SNOWFLAKE_SALES}),
b AS ({_assign_keys_sql("a", "model", _MODEL_GRAIN, _MODELS_WITH_BRANDS, ["snow_models", "snow_sales"])}),
c AS ({_assign_keys_sql("b", "color", "color_name", "shop_colors", ["shop_colors", "snow_sales"])}),
d AS ({_assign_keys_sql("c", "customer", _CUSTOMER_GRAIN, "shop_customers", ["shop_customers", "snow_sales"])})
SELECT id, {_next_sale_id_sql("snow_sales")} AS sale_id, model_id, color_id, customer_id,
       new_model, new_color, new_customer, price, sale_date
FROM d
"""

BRIDGE_APPEND = f"""
WITH a AS ({_BRIDGE_SALES}),
b AS ({_assign_keys_sql("a", "car", _CAR_GRAIN, _CARS_WITH_BRANDS, _CAR_ID_TABLES)}),
c AS ({_assign_keys_sql("b", "color", "color_name", "shop_colors", ["shop_colors", _CAR_ID_TABLES[2]])}),
d AS ({_assign_keys_sql("c", "customer", _CUSTOMER_GRAIN, "shop_customers", ["shop_customers", "bridge_sales"])})
SELECT id, {_next_sale_id_sql("bridge_sales")} AS sale_id, car_id, color_id, customer_id,
       new_car, new_color, new_customer, new_car OR new_color OR paired IS NULL AS new_pair,
       sale_date
FROM d LEFT JOIN (SELECT DISTINCT *, true AS paired FROM bridge_car_colors) USING (car_id, color_id)
"""

RESTATE_AFTER_CORRECTIONS = f"""
WITH {PARSED_LINES},
latest AS (SELECT {FEED_COLUMNS} FROM good QUALIFY line_id = max(line_id) OVER (PARTITION BY id)),
corrected AS (
    SELECT * FROM latest UNION ALL SELECT {FEED_COLUMNS} FROM raw_sales ANTI JOIN latest USING (id)
),
figures AS (
    SELECT brand_name, {YEAR}, is_after, count(*) AS sales, {MEAN_PRICE} AS price_avg
    FROM (
        SELECT false AS is_after, * FROM ({_SNOWFLAKE_SALES})
        UNION ALL BY NAME
        SELECT true AS is_after, * FROM ({accepted("corrected", BRAND, MODEL)})
    )
    GROUP BY 1, 2, 3
)
SELECT brand_name, year,
       max(if(is_after, 0, sales)) AS sales_before, max(if(is_after, sales, 0)) AS sales_after,
       max(price_avg) FILTER (NOT is_after) AS price_avg_before,
       max(price_avg) FILTER (is_after) AS price_avg_after
FROM figures
GROUP BY 1, 2
"""

STAGING_QUARANTINE = f"""
SELECT id, array_to_string(broken, ',') AS reasons
FROM ({validated_rows_sql("raw_sales", BRAND, MODEL)})
WHERE broken <> []
"""

STRICT_LOAD_GATE = f"""
WITH rules AS (
    SELECT unnest([
        'null_auto', 'null_price', 'null_sale_date', 'null_person_name', 'null_phone',
        'long_color', 'long_person_name', 'long_brand', 'long_model', 'long_phone', 'long_origin',
        'discount_overflow', 'origin_conflict'
    ]) AS rule
),
cases (variant, rule, n) AS (
    SELECT 'snowflake', rule, 0 FROM rules
    UNION ALL SELECT 'bridge', rule, 0 FROM rules WHERE rule <> 'long_model'
    UNION ALL SELECT 'snowflake', unnest(broken), 1 FROM ({validated_rows_sql("raw_sales", BRAND, MODEL)})
    UNION ALL SELECT 'bridge', unnest(broken), 1 FROM ({validated_rows_sql("raw_sales", LABEL, _NO_MODEL)})
)
SELECT variant, rule, CAST(sum(n) AS BIGINT) AS bad_rows,
       sum(sum(n)) OVER (PARTITION BY variant) = 0 AS may_load
FROM cases
GROUP BY 1, 2
"""

LOAD_RECONCILIATION = f"""
SELECT CAST(loaded_at AS DATE) AS load_date,
       count(*) AS staged_rows,
       count(*) FILTER (broken = []) AS loaded_rows,
       count(*) FILTER (broken <> []) AS rejected_rows,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28, 4)) AS staged_price,
       CAST(coalesce(sum(price) FILTER (broken = []), 0) AS DECIMAL(28, 4)) AS loaded_price,
       CAST(coalesce(sum(price) FILTER (broken <> []), 0) AS DECIMAL(28, 4)) AS rejected_price
FROM ({validated_rows_sql("raw_sales", BRAND, MODEL)})
GROUP BY 1
"""

PARSE_AUTO = f"""
SELECT id, if(auto IS NULL, NULL, {BRAND}) AS brand, {MODEL} AS model, {COLOR} AS color,
       if(auto IS NULL, NULL, {LABEL}) AS label, brand || ' ' || model AS display_name,
       coalesce(regexp_matches(auto, '{_CAR_TEXT_PATTERN}'), false) AS well_formed
FROM raw_sales
"""

MODEL_CATALOG = f"""
SELECT DISTINCT {MODEL_ID} AS model_id, {_BRAND_ID} AS brand_id, {_COUNTRY_ID} AS country_id,
       {_MODEL_GRAIN}, brand_origin AS country_name
FROM ({validated_rows_sql("raw_sales", BRAND, MODEL)})
WHERE NOT list_has_any(
    broken, ['null_auto', 'long_brand', 'long_model', 'long_origin', 'origin_conflict']
)
"""

CAR_DIMENSION = f"""
SELECT DISTINCT {_CAR_ID} AS car_id, {_BRAND_ID} AS brand_id, brand_name, brand_origin AS origin,
       gasoline_consumption, price
FROM ({validated_rows_sql("raw_sales", LABEL, _NO_MODEL)})
WHERE NOT list_has_any(
    broken, ['null_auto', 'null_price', 'long_brand', 'long_origin', 'origin_conflict']
)
"""

_VALID_CUSTOMERS = f"""
SELECT DISTINCT {_CUSTOMER_GRAIN} FROM raw_sales
WHERE length(rtrim(person_name, ' ')) <= 100 AND length(rtrim(phone, ' ')) <= 50
"""

CUSTOMER_DIMENSION = (
    f"SELECT {CUSTOMER_ID} AS customer_id, {_CUSTOMER_GRAIN} FROM ({_VALID_CUSTOMERS})"
)

MERGE_CUSTOMERS = f"""
SELECT *, false AS is_new FROM shop_customers
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM shop_customers) + {CUSTOMER_ID}, {_CUSTOMER_GRAIN}, true
FROM ({_VALID_CUSTOMERS} EXCEPT SELECT {_CUSTOMER_GRAIN} FROM shop_customers)
"""

CAR_COLOR_PAIRS = f"""
SELECT {LABEL} AS brand_name, gasoline_consumption, price, {COLOR} AS color_name, count(*) AS sales
FROM raw_sales
WHERE auto IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""

MIGRATE_BRIDGE_TO_SNOWFLAKE = f"""
WITH only_colors AS (
    SELECT car_id, min(color_id) AS color_id
    FROM bridge_car_colors GROUP BY 1 HAVING count(DISTINCT color_id) = 1
)
SELECT row_number() OVER (ORDER BY s.sale_id, car_id, customer_id, sale_date, discount) AS sale_id,
       s.sale_id AS old_sale_id,
       split_part(b.brand_name, ' ', 1) AS brand_name,
       regexp_replace(b.brand_name, '^[^ ]* ', '') AS model_name,
       origin AS country_name, gasoline_consumption, color_id, customer_id,
       CAST(round({WIDE_PRICE} * (100 - coalesce(discount, 0)) * 0.01, 4) AS DECIMAL(28, 4))
           AS price,
       sale_date, discount
FROM (SELECT DISTINCT * FROM bridge_sales) s
JOIN bridge_cars c USING (car_id)
JOIN bridge_brands b USING (brand_id)
LEFT JOIN only_colors USING (car_id)
WHERE b.brand_name IS NOT NULL AND c.price IS NOT NULL AND sale_date IS NOT NULL
"""
