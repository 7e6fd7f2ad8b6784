"""Reference DuckDB SQL for testing the customer identity clusters.

DuckDB measures edit distance in bytes, so the similar pairs are tested by brute force instead.
"""

CUSTOMER_IDENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM shop_customers a JOIN shop_customers b USING (person_name)
    WHERE person_name <> ''
    UNION
    SELECT a.customer_id, b.customer_id
    FROM shop_customers a JOIN shop_customers b USING (phone)
    WHERE regexp_matches(phone, '[0-9]')
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""
