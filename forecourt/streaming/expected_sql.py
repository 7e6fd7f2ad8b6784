"""DuckDB reference queries for the final tables of the streaming jobs, used by the tests."""

from forecourt.plans.ingest.expected_sql import FEED_COLUMNS, PARSED_LINES
from forecourt.plans.loads.expected_sql import (
    BRAND,
    CAR_COLOR_PAIRS,
    COLOR_ID,
    CUSTOMER_ID,
    LABEL,
    MODEL,
    MODEL_ID,
    accepted,
)
from forecourt.plans.reports.expected_sql import (
    BRANDED_SALES,
    MEAN_NET_PRICE,
    MEAN_PRICE,
    MONTH,
    YEAR,
)

STREAM_CSV_INGEST = f"""
WITH {PARSED_LINES}
SELECT {FEED_COLUMNS} FROM good QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
"""

STREAM_SNOWFLAKE_LOAD = f"""
SELECT id AS sale_id, {MODEL_ID} AS model_id, {COLOR_ID} AS color_id, {CUSTOMER_ID} AS customer_id,
       brand_name, model_name, gasoline_consumption, color_name, person_name, phone,
       price, sale_date
FROM ({accepted("raw_sales", BRAND, MODEL, tolerated="origin_conflict")})
"""

STREAM_CAR_COLORS = f"SELECT * EXCLUDE (sales) FROM ({CAR_COLOR_PAIRS})"

STREAM_BRAND_YEAR_PRICE = f"""
SELECT brand_name, {YEAR}, count(*) AS sales, min(price) AS price_min, max(price) AS price_max,
       {MEAN_PRICE} AS price_avg
FROM {BRANDED_SALES}
WHERE price IS NOT NULL AND sale_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_MONTHLY_PRICE = f"""
SELECT {YEAR}, {MONTH}, count(*) AS sales, {MEAN_NET_PRICE} AS price_avg
FROM (SELECT DISTINCT * FROM bridge_sales) JOIN bridge_cars USING (car_id)
WHERE sale_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_CUSTOMER_CARS = f"""
SELECT person_name, phone, count(*) AS purchases,
       string_agg(DISTINCT {LABEL}, ', ' ORDER BY {LABEL}) AS cars, max(sale_date) AS last_sale
FROM raw_sales
WHERE auto IS NOT NULL AND person_name IS NOT NULL AND phone IS NOT NULL
GROUP BY 1, 2
"""

STREAM_FEED_HEALTH = """
SELECT CAST(loaded_at AS DATE) AS load_date,
       count(*) AS staged_rows,
       count(*) FILTER (
           auto IS NULL OR price IS NULL OR sale_date IS NULL
           OR person_name IS NULL OR phone IS NULL
       ) AS incomplete_rows,
       count(*) FILTER (CAST(loaded_at AS DATE) - sale_date > 7) AS late_rows,
       CAST(100 AS DOUBLE) * count(*) FILTER (gasoline_consumption IS NULL) / count(*)
           AS missing_consumption_percent
FROM raw_sales
GROUP BY 1
"""
