"""DuckDB reference SQL that produces the expected report results for the tests.

DuckDB divides and averages decimals in floating point, so quotients are rounded using integer
arithmetic.
"""


def _scaled_integer_sql(expr: str, scale: int) -> str:
    """Build SQL for a decimal times ``10 ** scale``, as an integer.

    Converts through a string because multiplying could overflow.
    """
    varchar_expr = f"CAST(CAST({expr} AS DECIMAL(38, {scale})) AS VARCHAR)"
    return f"CAST(replace({varchar_expr}, '.', '') AS HUGEINT)"


def decimal_divide_sql(dividend: str, divisor: str, precision: int = 18) -> str:
    """Build SQL that divides two decimals, rounding half away from zero to two decimal places."""
    numer = _scaled_integer_sql(dividend, 8)
    denom = _scaled_integer_sql(divisor, 6)
    cents = f"sign({numer}) * ((2 * abs({numer}) + {denom}) // nullif(2 * {denom}, 0))"
    return f"CAST(CAST({cents} AS DECIMAL(36, 0)) * 0.01 AS DECIMAL({precision}, 2))"


WIDE_PRICE = "CAST(price AS DECIMAL(24, 4))"
_SCALED_NET_PRICE = f"{WIDE_PRICE} * (100 - discount)"

MEAN_PRICE = decimal_divide_sql("sum(price)", "count(price)")
MEAN_NET_PRICE = decimal_divide_sql(
    f"sum({_SCALED_NET_PRICE})", f"100 * count({_SCALED_NET_PRICE})", 24
)
YEAR = "CAST(year(sale_date) AS INTEGER) AS year"
MONTH = "CAST(month(sale_date) AS INTEGER) AS month"
BRANDED_SALES = (
    "snow_sales JOIN snow_models USING (model_id) JOIN snow_brands USING (brand_id)"
)

_LABELLED_SALES = (
    "bridge_sales JOIN bridge_cars USING (car_id) JOIN bridge_brands USING (brand_id)"
)
_DENORMALIZED_SALES = """
    snow_sales
    LEFT JOIN snow_models USING (model_id)
    LEFT JOIN snow_brands USING (brand_id)
    LEFT JOIN snow_countries USING (country_id)
"""
_MISSING_CONSUMPTION = """
SELECT CAST(100 AS DOUBLE) * (count(*) - count(gasoline_consumption)) / nullif(count(*), 0)
    AS null_gasoline_consumption
"""

SNOWFLAKE_MISSING_CONSUMPTION = f"{_MISSING_CONSUMPTION} FROM snow_models"

BRIDGE_MISSING_CONSUMPTION = f"{_MISSING_CONSUMPTION} FROM bridge_cars"

SNOWFLAKE_BRAND_YEAR_PRICE = f"""
SELECT brand_name, {YEAR}, {MEAN_PRICE} AS price_avg
FROM {BRANDED_SALES}
GROUP BY 1, 2 ORDER BY 1, 2
"""

BRIDGE_BRAND_YEAR_PRICE = f"""
SELECT brand_name, {YEAR}, {MEAN_NET_PRICE} AS price_avg
FROM {_LABELLED_SALES}
GROUP BY 1, 2 ORDER BY 1, 2
"""

SNOWFLAKE_MONTHLY_PRICE = f"""
SELECT {MONTH}, {YEAR}, {MEAN_PRICE} AS price_avg
FROM snow_sales
WHERE year(sale_date) = 2022
GROUP BY 1, 2 ORDER BY 1
"""

BRIDGE_MONTHLY_PRICE = f"""
SELECT {MONTH}, {YEAR}, {MEAN_NET_PRICE} AS price_avg
FROM bridge_sales JOIN bridge_cars USING (car_id)
WHERE year(sale_date) = 2022
GROUP BY 1, 2 ORDER BY 1
"""

_SNOWFLAKE_PURCHASES = f"""
SELECT person_name AS person, brand_name || ' ' || model_name AS car
FROM {BRANDED_SALES} JOIN shop_customers USING (customer_id)
"""

SNOWFLAKE_CUSTOMER_CARS = f"""
SELECT person, string_agg(car, ', ' ORDER BY car) AS cars
FROM ({_SNOWFLAKE_PURCHASES})
GROUP BY 1 ORDER BY 1
"""

CUSTOMER_CAR_COUNTS = f"""
SELECT person, car, count(*) AS purchases FROM ({_SNOWFLAKE_PURCHASES}) GROUP BY 1, 2
"""

BRIDGE_CUSTOMER_CARS = f"""
SELECT person_name AS person, string_agg(brand_name, ', ' ORDER BY brand_name) AS cars
FROM {_LABELLED_SALES} JOIN shop_customers USING (customer_id)
GROUP BY 1 ORDER BY 1
"""

SNOWFLAKE_ORIGIN_PRICE_RANGE = f"""
SELECT country_name AS brand_origin, max(list_price) AS price_max, min(list_price) AS price_min
FROM (
    SELECT country_name, CASE WHEN discount < 1 THEN price / (1 - discount) END AS list_price
    FROM {BRANDED_SALES} JOIN snow_countries USING (country_id)
)
GROUP BY 1
"""

SNOWFLAKE_ORIGIN_PRICE_RANGE_PERCENT = f"""
SELECT country_name AS brand_origin, max(list_price) AS price_max, min(list_price) AS price_min,
       count(*) - count(list_price) AS skipped_sales
FROM (
    SELECT country_name,
           CASE WHEN discount < 100 THEN {WIDE_PRICE} * 100 / (100 - discount) END AS list_price
    FROM {BRANDED_SALES} JOIN snow_countries USING (country_id)
)
GROUP BY 1
"""

BRIDGE_ORIGIN_PRICE_RANGE = """
SELECT origin AS brand_origin, max(price) AS price_max, min(price) AS price_min
FROM bridge_cars JOIN bridge_brands USING (brand_id)
GROUP BY 1
"""

CUSTOMERS_BY_PREFIX = """
SELECT count(*) AS persons_from_usa FROM shop_customers WHERE starts_with(phone, '+1')
"""

CUSTOMERS_BY_DIAL_CODE = r"""
SELECT nullif(regexp_extract(ltrim(phone, ' '), '^(\+|00)(\d{1,3})\D', 2), '') AS dial_code,
       count(*) AS customers,
       count(DISTINCT phone) AS phones,
       count(*) FILTER (starts_with(phone, '+1')) AS plus_one_customers
FROM shop_customers
GROUP BY 1
"""

HIERARCHY_SALES_SUMMARY = f"""
SELECT CAST(3 - grouping(country_name) - grouping(brand_name) - grouping(model_name) AS INTEGER)
           AS depth,
       country_name, brand_name, model_name,
       count(*) AS sales, min(price) AS price_min, max(price) AS price_max,
       {MEAN_PRICE} AS price_avg
FROM {_DENORMALIZED_SALES}
GROUP BY ROLLUP (country_name, brand_name, model_name)
"""

CUSTOMER_PURCHASE_SUMMARY = f"""
WITH favourites AS (
    SELECT customer_id, brand_name AS top_brand
    FROM {BRANDED_SALES}
    WHERE brand_name IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, brand_name) = 1
)
SELECT customer_id, person_name, count(sale_id) AS purchases,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28, 4)) AS spent,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale, top_brand
FROM shop_customers
LEFT JOIN snow_sales USING (customer_id)
LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, person_name, top_brand
"""

LABEL_COLOR_RANGE = """
SELECT brand_name, count(DISTINCT car_id) AS cars, count(DISTINCT color_name) AS color_count,
       string_agg(DISTINCT color_name, ',' ORDER BY color_name) AS colors
FROM bridge_car_colors
JOIN shop_colors USING (color_id)
JOIN bridge_cars USING (car_id)
JOIN bridge_brands USING (brand_id)
WHERE color_name IS NOT NULL
GROUP BY 1
"""

FLATTEN_SNOWFLAKE = f"""
SELECT sale_id, brand_name || ' ' || model_name || ',' || color_name AS auto,
       gasoline_consumption, price, sale_date, person_name, phone, discount,
       country_name AS brand_origin, CAST(year(sale_date) AS INTEGER) AS sale_year
FROM {_DENORMALIZED_SALES}
LEFT JOIN shop_colors USING (color_id)
LEFT JOIN shop_customers USING (customer_id)
"""

FLATTEN_BRIDGE = f"""
SELECT sale_id, brand_name AS label, gasoline_consumption, price,
       {decimal_divide_sql(_SCALED_NET_PRICE, "100", 28)} AS net_price,
       sale_date, person_name, phone, discount, origin AS brand_origin,
       CAST(year(sale_date) AS INTEGER) AS sale_year
FROM bridge_sales
LEFT JOIN bridge_cars USING (car_id)
LEFT JOIN bridge_brands USING (brand_id)
LEFT JOIN shop_customers USING (customer_id)
"""

REFRESH_BRAND_YEAR_PRICE = f"""
WITH taken AS (
    SELECT CAST(year(loaded_at) AS INTEGER) AS batch, split_part(auto, ' ', 1) AS brand_name,
           {YEAR}, price
    FROM raw_sales
    WHERE auto IS NOT NULL AND price IS NOT NULL AND sale_date IS NOT NULL
),
touched AS (SELECT DISTINCT batch AS load_year, brand_name, year FROM taken)
SELECT load_year, brand_name, year, count(*) FILTER (batch = load_year) AS batch_sales,
       count(*) AS sales, {MEAN_PRICE} AS price_avg
FROM touched JOIN taken USING (brand_name, year)
WHERE batch <= load_year
GROUP BY 1, 2, 3
"""
