"""Reference DuckDB SQL for the expected results of the audit, delete and repair queries.

The constraints are deliberately duplicated here, so that an error in the table specs shows up as
a test mismatch.
"""

from forecourt.plans.reports.expected_sql import MEAN_NET_PRICE

from collections.abc import Iterable

_PRIMARY_KEYS = {
    "snow_countries": "country_id",
    "snow_brands": "brand_id",
    "snow_models": "model_id",
    "shop_colors": "color_id",
    "shop_customers": "customer_id",
    "snow_sales": "sale_id",
    "bridge_brands": "brand_id",
    "bridge_cars": "car_id",
    "bridge_sales": "sale_id",
}
_NATURAL_KEYS = {
    "snow_countries": "country_name",
    "snow_brands": "brand_name",
    "snow_models": "model_name, brand_id, gasoline_consumption",
    "shop_colors": "color_name",
    "shop_customers": "person_name, phone",
    "bridge_brands": "brand_name",
    "bridge_cars": "brand_id, gasoline_consumption, price",
}
_REQUIRED_COLUMNS = [
    ("snow_brands", "brand_name"),
    ("snow_models", "model_name"),
    ("snow_sales", "price"),
    ("snow_sales", "sale_date"),
    ("shop_colors", "color_name"),
    ("shop_customers", "person_name"),
    ("shop_customers", "phone"),
    ("bridge_brands", "brand_name"),
    ("bridge_cars", "price"),
    ("bridge_sales", "sale_date"),
]
_LENGTH_LIMITS = [
    ("snow_countries", "country_name", 50),
    ("snow_brands", "brand_name", 50),
    ("snow_models", "model_name", 50),
    ("shop_colors", "color_name", 30),
    ("shop_customers", "person_name", 100),
    ("shop_customers", "phone", 50),
    ("bridge_brands", "brand_name", 50),
    ("bridge_brands", "origin", 50),
]
_FOREIGN_KEYS = [
    ("snow_brands", "snow_countries"),
    ("snow_models", "snow_brands"),
    ("snow_sales", "snow_models"),
    ("snow_sales", "shop_colors"),
    ("snow_sales", "shop_customers"),
    ("bridge_cars", "bridge_brands"),
    ("bridge_sales", "bridge_cars"),
    ("bridge_sales", "shop_customers"),
    ("bridge_car_colors", "bridge_cars"),
    ("bridge_car_colors", "shop_colors"),
]


def _union(selects: Iterable[str]) -> str:
    return " UNION ALL ".join(selects)


_KEYED_ROWS = _union(
    f"SELECT '{table}', {key}, NULL, {key} IS NULL, CAST(t AS VARCHAR) FROM {table} t"
    for table, key in _PRIMARY_KEYS.items()
)

AUDIT_PRIMARY_KEYS = f"""
WITH keyed (table_name, key_1, key_2, is_null, whole_row) AS (
    SELECT 'bridge_car_colors', car_id, color_id, car_id IS NULL OR color_id IS NULL, ''
    FROM bridge_car_colors
    UNION ALL {_KEYED_ROWS}
)
SELECT table_name, key_1, key_2, if(is_null, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed
GROUP BY table_name, key_1, key_2, is_null
HAVING is_null OR count(*) > 1
"""

AUDIT_UNIQUE_VALUES = _union(f"""
    SELECT '{table}' AS table_name, min({_PRIMARY_KEYS[table]}) AS first_id,
           max({_PRIMARY_KEYS[table]}) AS last_id, count(*) AS row_count
    FROM (SELECT {_PRIMARY_KEYS[table]}, {columns} FROM {table})
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY {columns} HAVING count(*) > 1
    """ for table, columns in _NATURAL_KEYS.items())

AUDIT_REQUIRED_VALUES = _union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) FILTER ({column} IS NULL) AS null_rows, count(*) AS total_rows
    FROM {table}
    """ for table, column in _REQUIRED_COLUMNS)

AUDIT_FOREIGN_KEYS = _union(f"""
    SELECT '{child}' AS table_name, '{_PRIMARY_KEYS[parent]}' AS column_name,
           {_PRIMARY_KEYS[parent]} AS missing_id, count(*) AS orphan_rows
    FROM {child} ANTI JOIN {parent} USING ({_PRIMARY_KEYS[parent]})
    WHERE {_PRIMARY_KEYS[parent]} IS NOT NULL
    GROUP BY 3
    """ for child, parent in _FOREIGN_KEYS)

AUDIT_TEXT_LENGTHS = _union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {_PRIMARY_KEYS[table]} AS row_id,
           CAST(length(rtrim({column}, ' ')) AS INTEGER) AS text_length, {limit} AS max_length
    FROM {table}
    WHERE text_length > {limit}
    """ for table, column, limit in _LENGTH_LIMITS)

_REFERENCES = _union(f"""
    SELECT '{parent}', p.{_PRIMARY_KEYS[parent]}, c.{_PRIMARY_KEYS[parent]}, {child == "bridge_car_colors"}
    FROM {parent} p LEFT JOIN {child} c USING ({_PRIMARY_KEYS[parent]})
    """ for child, parent in _FOREIGN_KEYS)

DELETE_BLOCKERS = f"""
WITH mentions (table_name, row_id, mention, cascades) AS ({_REFERENCES})
SELECT table_name, row_id, count(mention) FILTER (NOT cascades) AS blocking_rows,
       count(mention) FILTER (cascades) AS cascading_rows, blocking_rows = 0 AS deletable
FROM mentions
GROUP BY 1, 2
"""

DELETE_COLORS_CASCADE = """
SELECT car_id, color_id
FROM bridge_car_colors
ANTI JOIN (SELECT color_id FROM shop_colors WHERE color_name = ' red') USING (color_id)
"""

DELETE_CARS_GUARDED = """
SELECT car_id, if(sales > 0, 'blocked', 'deleted') AS status, sales AS blocking_sales,
       if(sales > 0, 0, color_rows) AS color_rows_deleted
FROM (
    SELECT car_id,
           (SELECT count(*) FROM bridge_sales s WHERE s.car_id = c.car_id) AS sales,
           (SELECT count(*) FROM bridge_car_colors p WHERE p.car_id = c.car_id) AS color_rows
    FROM bridge_cars c
    WHERE price < 15000
)
"""

PURGE_ORPHANS = """
WITH brands AS (
    SELECT brand_id, 'missing_parent' AS cause
    FROM snow_brands ANTI JOIN snow_countries USING (country_id)
    WHERE country_id IS NOT NULL
),
models AS (
    SELECT model_id,
           CASE WHEN brand_id NOT IN (SELECT brand_id FROM snow_brands) THEN 'missing_parent'
                WHEN brand_id IN (SELECT brand_id FROM brands) THEN 'removed_parent'
           END AS cause
    FROM snow_models
    WHERE brand_id IS NOT NULL AND cause IS NOT NULL
),
sales AS (
    SELECT sale_id,
           CASE WHEN model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM snow_models)
                  OR color_id IS NOT NULL AND color_id NOT IN (SELECT color_id FROM shop_colors)
                  OR customer_id IS NOT NULL
                     AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
                THEN 'missing_parent'
                WHEN model_id IN (SELECT model_id FROM models) THEN 'removed_parent'
           END AS cause
    FROM snow_sales
    WHERE cause IS NOT NULL
)
SELECT 'snow_brands' AS table_name, brand_id AS row_id, cause FROM brands
UNION ALL SELECT 'snow_models', * FROM models
UNION ALL SELECT 'snow_sales', * FROM sales
"""

PURGE_BRIDGE_ORPHANS = """
WITH cars AS (
    SELECT car_id FROM bridge_cars ANTI JOIN bridge_brands USING (brand_id)
    WHERE brand_id IS NOT NULL
),
children (table_name, car_id, other_is_missing) AS (
    SELECT 'bridge_sales', car_id, s.customer_id IS NOT NULL AND c.customer_id IS NULL
    FROM bridge_sales s LEFT JOIN shop_customers c USING (customer_id)
    UNION ALL
    SELECT 'bridge_car_colors', car_id, p.color_id IS NOT NULL AND c.color_id IS NULL
    FROM bridge_car_colors p LEFT JOIN shop_colors c USING (color_id)
),
removed (table_name, cause) AS (
    SELECT 'bridge_cars', 'missing_parent' FROM cars
    UNION ALL
    SELECT table_name,
           CASE WHEN other_is_missing
                  OR car_id IS NOT NULL AND car_id NOT IN (SELECT car_id FROM bridge_cars)
                THEN 'missing_parent'
                WHEN car_id IN (SELECT car_id FROM cars) THEN 'removed_parent'
           END
    FROM children
)
SELECT table_name, cause, count(*) AS removed_rows FROM removed WHERE cause IS NOT NULL GROUP BY ALL
"""

REPAIR_RERUN_DUPLICATES = f"""
WITH models AS (
    SELECT model_id, min(model_id) OVER (PARTITION BY {_NATURAL_KEYS["snow_models"]}) AS survivor
    FROM snow_models
),
customers AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY person_name, phone) AS survivor
    FROM shop_customers
)
SELECT sale_id, coalesce(m.survivor, s.model_id) AS model_id,
       coalesce(c.survivor, s.customer_id) AS customer_id,
       coalesce(m.survivor <> s.model_id OR c.survivor <> s.customer_id, false) AS changed
FROM snow_sales s LEFT JOIN models m USING (model_id) LEFT JOIN customers c USING (customer_id)
"""

REPAIR_BRIDGE_DUPLICATES = f"""
WITH cars AS (
    SELECT car_id, min(car_id) OVER (PARTITION BY {_NATURAL_KEYS["bridge_cars"]}) AS car
    FROM bridge_cars
),
buyers AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY person_name, phone) AS buyer
    FROM shop_customers
)
SELECT 'bridge_cars' AS table_name, count(*) AS rows_before, count(DISTINCT car) AS rows_after
FROM cars
UNION ALL
SELECT 'shop_customers', count(*), count(DISTINCT buyer) FROM buyers
UNION ALL
SELECT 'bridge_car_colors', count(*), count(DISTINCT (coalesce(car, car_id), color_id))
FROM bridge_car_colors LEFT JOIN cars USING (car_id)
UNION ALL
SELECT 'bridge_sales', count(*), count(DISTINCT (
           sale_id, coalesce(car, car_id), coalesce(buyer, customer_id), sale_date, discount
       ))
FROM bridge_sales LEFT JOIN cars USING (car_id) LEFT JOIN buyers USING (customer_id)
"""

DELETE_AND_REPORT = f"""
WITH car AS (
    SELECT *, min(car_id) OVER (PARTITION BY brand_id, gasoline_consumption, price) AS car
    FROM bridge_cars
),
buyer AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY person_name, phone) AS buyer
    FROM shop_customers
),
remaining AS (
    SELECT * FROM car JOIN bridge_brands USING (brand_id)
    WHERE coalesce(price >= 15000, true)
       OR car IN (SELECT car FROM bridge_sales JOIN car USING (car_id))
),
facts AS (
    SELECT 'car' AS kind, brand_name, car, price AS car_price FROM remaining
    UNION ALL BY NAME
    SELECT 'pair' AS kind, brand_name, car, color_id
    FROM remaining JOIN bridge_car_colors USING (car_id) JOIN shop_colors USING (color_id)
    WHERE color_name IS DISTINCT FROM ' red'
    UNION ALL BY NAME
    SELECT 'sale' AS kind, brand_name, car, price, discount, buyer
    FROM remaining JOIN bridge_sales USING (car_id) LEFT JOIN buyer USING (customer_id)
)
SELECT brand_name, count(DISTINCT car) AS cars,
       min(car_price) AS price_min, max(car_price) AS price_max,
       count(DISTINCT (car, color_id)) FILTER (kind = 'pair') AS color_pairs,
       count(*) FILTER (kind = 'sale') AS sales, count(DISTINCT buyer) AS buyers,
       {MEAN_NET_PRICE} AS price_avg
FROM facts
GROUP BY 1
"""


def _row_outcomes_sql(
    table: str,
    key: str,
    checks: str,
    dedup_key: str,
    *parents: str,
    conflict: str = "false",
) -> str:
    """Build the CTE that assigns an outcome to each row of a table.

    ``checks`` holds CASE branches for violations; ``dedup_key`` identifies duplicate rows.
    """
    joins = " ".join(
        f"LEFT JOIN {parent} ON {parent}.row_id = {parent}_id" for parent in parents
    )
    remapped_keys = "".join(
        f"{parent}.survivor_id AS new_{parent}, " for parent in parents
    )
    is_orphan = "".join(
        f" OR {parent}_id IS NOT NULL AND new_{parent} IS NULL" for parent in parents
    )
    is_remapped = "".join(f" OR {parent}_id <> new_{parent}" for parent in parents)
    return f"""
    {key} AS (
        SELECT '{table}' AS table_name, {key}_id AS row_id,
               CASE WHEN cause IS NOT NULL THEN cause WHEN first_id < row_id THEN 'merged'
                    WHEN false {is_remapped} THEN 'repointed' ELSE 'kept'
               END AS outcome,
               if(cause IS NULL, first_id, NULL) AS survivor_id
        FROM (SELECT *, min({key}_id) OVER (PARTITION BY cause, {dedup_key}) AS first_id FROM (
            SELECT *, coalesce(fault, if({conflict}, 'origin_conflict', NULL)) AS cause FROM (
                SELECT t.*, {remapped_keys}
                       CASE {checks} WHEN false {is_orphan} THEN 'orphan' END AS fault
                FROM {table} t {joins}
            )
        ))
    )"""


def _length_check_sql(column: str, limit: int) -> str:
    return f" WHEN length(rtrim({column}, ' ')) > {limit} THEN 'too_long'"


def _null_checks_sql(*columns: str) -> str:
    return "".join(f" WHEN {column} IS NULL THEN 'null_value'" for column in columns)


_OUTCOME_CTES = (
    _row_outcomes_sql(
        "snow_countries",
        "country",
        _length_check_sql("country_name", 50),
        "country_name, if(country_name IS NULL, country_id, 0)",
    ),
    _row_outcomes_sql(
        "snow_brands",
        "brand",
        _null_checks_sql("brand_name") + _length_check_sql("brand_name", 50),
        "brand_name, new_country",
        "country",
        conflict="count(DISTINCT [new_country]) OVER (PARTITION BY brand_name, fault) > 1",
    ),
    _row_outcomes_sql(
        "snow_models",
        "model",
        _null_checks_sql("model_name") + _length_check_sql("model_name", 50),
        "model_name, new_brand, gasoline_consumption",
        "brand",
    ),
    _row_outcomes_sql(
        "shop_colors",
        "color",
        _null_checks_sql("color_name") + _length_check_sql("color_name", 30),
        "color_name",
    ),
    _row_outcomes_sql(
        "shop_customers",
        "customer",
        _null_checks_sql("person_name", "phone")
        + _length_check_sql("person_name", 100)
        + _length_check_sql("phone", 50),
        "person_name, phone",
    ),
    _row_outcomes_sql(
        "snow_sales",
        "sale",
        _null_checks_sql("price", "sale_date"),
        "sale_id",
        "model",
        "color",
        "customer",
    ),
)

RESTORE_CONSTRAINTS = f"""
WITH {", ".join(_OUTCOME_CTES)}
FROM country UNION ALL FROM brand UNION ALL FROM model
UNION ALL FROM color UNION ALL FROM customer UNION ALL FROM sale
"""
