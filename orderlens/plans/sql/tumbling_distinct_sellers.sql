-- Exact distinct sellers (NULL counting once) per location and 5-minute tumbling window, strict decoding.
WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN decode(value) END AS j
  FROM order_messages),
d AS (
  SELECT "partition", "offset", "timestamp", j,
         json_extract_string(j, '$.customer_id') AS customer_id,
         json_extract_string(j, '$.location') AS location,
         json_extract_string(j, '$.order_date') AS order_date,
         json_extract_string(j, '$.order_id') AS order_id,
         CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract_string(j, '$.price') AS DOUBLE)
              WHEN json_type(j, '$.price') = 'VARCHAR' AND json_extract_string(j, '$.price') = 'NaN'
                THEN CAST('NaN' AS DOUBLE) END AS price,
         json_extract_string(j, '$.product_id') AS product_id,
         json_extract_string(j, '$.seller_id') AS seller_id,
         json_extract_string(j, '$.status') AS status
  FROM m),
s AS (
  SELECT * FROM d
  WHERE j IS NOT NULL
    AND list_has_all(json_keys(j), ['customer_id', 'location', 'order_date', 'order_id', 'price', 'seller_id', 'status'])
    AND json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')
    AND json_type(j, '$.customer_id') IN ('VARCHAR', 'NULL') AND json_type(j, '$.location') IN ('VARCHAR', 'NULL')
    AND json_type(j, '$.order_date') IN ('VARCHAR', 'NULL') AND json_type(j, '$.order_id') IN ('VARCHAR', 'NULL')
    AND json_type(j, '$.seller_id') IN ('VARCHAR', 'NULL') AND json_type(j, '$.status') IN ('VARCHAR', 'NULL')),
w AS (SELECT *, to_timestamp(CAST(floor(epoch("timestamp") / 300) * 300 AS BIGINT)) AS window_start FROM s)
SELECT location, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT seller_id) + max(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END) AS seller_count
FROM w GROUP BY location, window_start
