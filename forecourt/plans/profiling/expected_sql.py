"""DuckDB reference SQL for testing the profiles, including exact baselines for the estimates."""

from forecourt.plans.ingest.expected_sql import FEED_COLUMNS
from forecourt.plans.loads.expected_sql import BRAND, PARSE_AUTO
from forecourt.plans.reports.expected_sql import (
    BRANDED_SALES,
    MEAN_NET_PRICE,
    MEAN_PRICE,
    WIDE_PRICE,
    YEAR,
    decimal_divide_sql,
)

PARSED_SALES = f"sales AS (SELECT * FROM raw_sales JOIN ({PARSE_AUTO}) USING (id))"

_CUSTOMERS_CTE = """
buyers AS (
    SELECT DISTINCT person_name, phone FROM raw_sales
    WHERE person_name IS NOT NULL AND phone IS NOT NULL
)
"""
_DEPENDENCIES = {
    "brand_to_origin": ("brand", "brand_origin"),
    "label_to_origin": ("label", "brand_origin"),
    "label_to_consumption": ("label", "gasoline_consumption"),
    "model_to_brand": ("model", "brand"),
    "phone_to_name": ("phone", "person_name"),
    "name_to_phone": ("person_name", "phone"),
    "price_to_label": ("price", "label"),
}

STAGING_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows,
           CAST(100 AS DOUBLE) * null_rows / nullif(total_rows, 0) AS null_percent,
           count(DISTINCT {column}) AS distinct_values,
           CAST(max(if(typeof({column}) = 'VARCHAR', length(CAST({column} AS VARCHAR)), NULL))
               AS INTEGER) AS max_length
    FROM raw_sales
    """ for column in FEED_COLUMNS.split(", "))

DEPENDENCY_CHECK = f"WITH {PARSED_SALES}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS dependency, count(*) AS left_values,
           count(*) FILTER (rights > 1) AS broken_values,
           CAST(coalesce(sum(n) FILTER (rights > 1), 0) AS BIGINT) AS affected_rows
    FROM (
        SELECT count(DISTINCT [{dependent}]) AS rights, count(*) AS n
        FROM sales WHERE {determinant} IS NOT NULL GROUP BY {determinant}
    )
    """ for name, (determinant, dependent) in _DEPENDENCIES.items())

ORIGIN_CONFLICTS = f"""
WITH {PARSED_SALES}
SELECT variant, brand_name, brand_origin, count(*) AS sales,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM (
    SELECT 'snowflake' AS variant, brand AS brand_name, * FROM sales
    UNION ALL SELECT 'bridge', label, * FROM sales
)
WHERE auto IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY count(*) OVER (PARTITION BY variant, brand_name) > 1
"""

DOUBLE_ENTERED_SALES = f"""
SELECT id, min(id) OVER sale AS first_id, count(*) OVER sale AS entries
FROM raw_sales
WINDOW sale AS (PARTITION BY {FEED_COLUMNS.removeprefix("id, ")})
QUALIFY id > first_id
"""

DISCOUNT_UNIT_PROFILE = f"""
SELECT year, discount_kind, count(*) AS sales,
       CAST(100 AS DOUBLE) * count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_percent,
       CAST(sum(price) AS DECIMAL(28, 4)) AS price_sum
FROM (
    SELECT {YEAR}, price,
           CASE WHEN discount >= 100 THEN 'excessive'
                WHEN discount >= 1 THEN 'percent'
                WHEN discount > 0 THEN 'fraction'
                WHEN discount = 0 THEN 'zero'
                WHEN discount < 0 THEN 'negative'
                ELSE 'missing'
           END AS discount_kind
    FROM raw_sales
)
GROUP BY 1, 2
"""

PRICE_READING_COMPARISON = f"""
SELECT {BRAND} AS brand_name, {YEAR}, count(*) AS sales, {MEAN_PRICE} AS snowflake_avg,
       CAST({MEAN_NET_PRICE} AS DECIMAL(18, 2)) AS bridge_avg,
       {decimal_divide_sql(f"sum({WIDE_PRICE} * discount)", "100", 28)} AS revenue_gap
FROM raw_sales
WHERE auto IS NOT NULL AND price IS NOT NULL AND sale_date IS NOT NULL
  AND discount BETWEEN 0 AND 100
GROUP BY 1, 2
"""

NET_AND_LIST_PRICES = f"""
SELECT id,
       {decimal_divide_sql(f"{WIDE_PRICE} * (100 - discount)", "100", 38)} AS net_percent,
       {decimal_divide_sql(f"{WIDE_PRICE} * (1 - discount)", "1", 38)} AS net_fraction,
       if(discount < 100, {decimal_divide_sql(f"{WIDE_PRICE} * 100", "100 - discount", 38)}, NULL)
           AS list_percent,
       if(discount < 1, {decimal_divide_sql("price", "1 - discount", 38)}, NULL) AS list_fraction
FROM raw_sales
"""

SNOWFLAKE_PARTIAL_MATCH = f"""
WITH {PARSED_SALES}, {_CUSTOMERS_CTE},
models AS (SELECT DISTINCT brand, model, gasoline_consumption FROM sales WHERE auto IS NOT NULL)
SELECT *, model_matches * customer_matches AS sales_made
FROM (
    SELECT id,
           (SELECT count(*) FROM models m WHERE m.model = s.model) AS model_matches,
           (SELECT count(*) FROM buyers b WHERE b.phone = s.phone) AS customer_matches
    FROM sales s
)
"""

BRIDGE_PARTIAL_MATCH = f"""
WITH {PARSED_SALES}, {_CUSTOMERS_CTE},
cars AS (SELECT DISTINCT label, gasoline_consumption, price FROM sales WHERE auto IS NOT NULL)
SELECT *, car_matches * customer_matches AS sales_made
FROM (
    SELECT id,
           (SELECT count(*) FROM cars c WHERE c.price = s.price) AS car_matches,
           (SELECT count(*) FROM buyers b WHERE b.person_name = s.person_name) AS customer_matches
    FROM sales s
)
"""

CAR_COLORS_PARTIAL_MATCH = f"""
WITH {PARSED_SALES}
SELECT DISTINCT label AS brand_name, gasoline_consumption, price,
       count(DISTINCT color) OVER (PARTITION BY label, gasoline_consumption, price) AS own_colors,
       count(DISTINCT color) OVER (PARTITION BY price) AS matched_colors,
       count(*) OVER (PARTITION BY price) AS matched_rows
FROM sales
WHERE auto IS NOT NULL AND price IS NOT NULL
"""

EXACT_DIMENSION_SIZES = f"""
WITH {PARSED_SALES}
UNPIVOT (
    SELECT count(DISTINCT [brand_origin]) AS countries,
           count(DISTINCT (brand, brand_origin)) AS brands,
           count(DISTINCT (brand, model, gasoline_consumption)) AS models,
           count(DISTINCT color) AS colors,
           count(DISTINCT (person_name, phone)) AS customers,
           count(DISTINCT (label, brand_origin)) AS labels,
           count(DISTINCT (label, gasoline_consumption, price)) AS cars,
           count(DISTINCT (label, gasoline_consumption, price, color)) AS car_colors
    FROM sales
    WHERE auto IS NOT NULL
) ON COLUMNS(*)
"""

EXACT_BUYERS = f"""
SELECT brand_name, year, count(*) AS sales, count(DISTINCT customer_id) AS buyers
FROM (SELECT brand_name, {YEAR}, customer_id FROM {BRANDED_SALES})
WHERE COLUMNS(*) IS NOT NULL
GROUP BY brand_name, ROLLUP (year)
"""

SORTED_PRICES = """
SELECT brand_origin, list(price ORDER BY price) FROM raw_sales WHERE price IS NOT NULL GROUP BY 1
"""

EXACT_VALUE_COUNTS = f"""
WITH {PARSED_SALES}
SELECT 'person_name', person_name, count(*) FROM sales GROUP BY 2
UNION ALL SELECT 'phone', phone, count(*) FROM sales GROUP BY 2
UNION ALL SELECT 'label', label, count(*) FROM sales GROUP BY 2
"""
