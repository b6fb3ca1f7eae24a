-- Customers' placed orders in sessions that a pause of more than 30 minutes ends, closed 6 hours before the latest message.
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
t AS (
  SELECT DISTINCT customer_id, location, order_date, order_id, price, product_id, seller_id, status, CAST(order_date AS TIMESTAMPTZ) AS at_
  FROM d WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
         AND try_cast(substr(order_date, 1, 19) AS TIMESTAMP) IS NOT NULL),
o AS (SELECT *, lag(at_) OVER (PARTITION BY customer_id ORDER BY at_) AS before FROM t
      WHERE lower(status) = 'created' AND customer_id IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR at_ > before + INTERVAL 30 MINUTE)
               OVER (PARTITION BY customer_id ORDER BY at_ RANGE UNBOUNDED PRECEDING) AS session_no FROM o)
SELECT customer_id, min(at_) AS session_start, max(at_) AS session_end, count(DISTINCT order_id) AS orders, sum(price) AS order_value
FROM s GROUP BY customer_id, session_no
HAVING max(at_) + INTERVAL 30 MINUTE <= (SELECT max(at_) - INTERVAL 6 HOUR FROM t)
