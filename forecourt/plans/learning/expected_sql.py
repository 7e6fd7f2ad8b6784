"""DuckDB reference SQL for origin resolution, used as the expected result in tests.

The other learning jobs have no single correct result and are tested on accuracy instead.
"""

SETTLE_ORIGINS = """
WITH sales AS (
    SELECT id, split_part(auto, ' ', 1) AS brand_name, brand_origin AS stated_origin
    FROM raw_sales
    WHERE auto IS NOT NULL
),
usual AS (
    SELECT brand_name, stated_origin AS settled_origin
    FROM sales
    GROUP BY 1, 2
    WINDOW brand AS (PARTITION BY brand_name)
    QUALIFY 10 * count(stated_origin) >= 9 * sum(count(stated_origin)) OVER brand
        AND 2 * count(stated_origin) > sum(count(*)) OVER brand
)
SELECT id, brand_name, stated_origin, settled_origin
FROM sales JOIN usual USING (brand_name)
WHERE stated_origin IS DISTINCT FROM settled_origin
"""
