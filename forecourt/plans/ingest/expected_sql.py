"""DuckDB reference queries that compute the expected results of the ingest jobs for tests."""

FEED_COLUMNS = "id, auto, gasoline_consumption, price, sale_date, person_name, phone, discount, brand_origin"

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"

PARSED_LINES = rf"""
split AS (
    SELECT *,
           regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS is_sound,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') WHEN f <> 'null' THEN f END
            FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS t
    FROM csv_lines
    WHERE line_no <> 1
),
typed AS (
    SELECT *,
           TRY_CAST(if(regexp_full_match(t[1], '[+-]?\d+'), t[1], NULL) AS BIGINT) AS id,
           t[2] AS auto,
           TRY_CAST(if(regexp_full_match(t[3], '{_NUMBER_PATTERN}'), t[3], NULL) AS DECIMAL(18, 4))
               AS gasoline_consumption,
           TRY_CAST(if(regexp_full_match(t[4], '{_NUMBER_PATTERN}'), t[4], NULL) AS DECIMAL(18, 4))
               AS price,
           TRY_CAST(if(regexp_full_match(t[5], '\d\d\d\d-\d\d-\d\d') AND t[5] >= '0001', t[5], NULL)
               AS DATE) AS sale_date,
           t[6] AS person_name,
           t[7] AS phone,
           TRY_CAST(if(regexp_full_match(t[8], '{_NUMBER_PATTERN}'), t[8], NULL) AS DECIMAL(18, 4))
               AS discount,
           t[9] AS brand_origin
    FROM split
),
parsed AS (
    SELECT line_id, file_name, line_no, {FEED_COLUMNS},
           CASE WHEN NOT is_sound THEN 'quoting'
                WHEN len(t) <> 9 THEN 'field_count'
                WHEN (t[1] IS NOT NULL AND id IS NULL)
                  OR (t[3] IS NOT NULL AND gasoline_consumption IS NULL)
                  OR (t[4] IS NOT NULL AND price IS NULL)
                  OR (t[5] IS NOT NULL AND sale_date IS NULL)
                  OR (t[8] IS NOT NULL AND discount IS NULL) THEN 'bad_value'
                WHEN id IS NULL THEN 'null_id'
           END AS reason
    FROM typed
),
good AS (SELECT * FROM parsed WHERE reason IS NULL)
"""

INVALID_LINES = f"""
{PARSED_LINES},
faulty AS (
    SELECT line_id, file_name, line_no, reason FROM parsed WHERE reason IS NOT NULL
    UNION ALL
    SELECT line_id, file_name, line_no, 'repeated_id' FROM good
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name, id)
)
"""

STAGED_FILES = f"""
{INVALID_LINES},
staged AS (
    SELECT {FEED_COLUMNS} FROM good
    WHERE file_name NOT IN (SELECT file_name FROM faulty)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
)
"""

CSV_BAD_LINES = f"WITH {INVALID_LINES} SELECT * FROM faulty"

CSV_TO_STAGING = f"WITH {STAGED_FILES} SELECT * FROM staged"

DELIVERY_SUMMARY = f"""
WITH {INVALID_LINES},
sound AS (SELECT * FROM good ANTI JOIN faulty USING (file_name)),
firsts AS (SELECT min(line_id) AS line_id FROM sound GROUP BY id),
changed AS (SELECT min(line_id) AS line_id FROM sound GROUP BY {FEED_COLUMNS} EXCEPT SELECT * FROM firsts)
SELECT file_name, count(*) FILTER (line_no <> 1) AS records,
       count(*) FILTER (line_id IN (SELECT line_id FROM faulty)) AS faulty_lines,
       count(*) FILTER (line_id IN (SELECT line_id FROM firsts)) AS new_records,
       count(*) FILTER (line_id IN (SELECT line_id FROM changed)) AS corrections,
       CASE WHEN faulty_lines > 0 THEN 'rejected' WHEN records = 0 THEN 'empty'
            WHEN new_records > 0 THEN 'loaded' WHEN corrections > 0 THEN 'correcting' ELSE 'resent'
       END AS status
FROM csv_lines
GROUP BY 1
"""

STAGING_UPSERT = f"""
WITH {PARSED_LINES},
latest AS (
    SELECT {FEED_COLUMNS} FROM good QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
),
differing AS (SELECT * FROM latest EXCEPT SELECT {FEED_COLUMNS} FROM raw_sales)
SELECT *, if(id IN (SELECT id FROM raw_sales), 'updated', 'inserted') AS action FROM differing
UNION ALL
SELECT {FEED_COLUMNS}, 'unchanged' FROM raw_sales ANTI JOIN differing USING (id)
"""
