-- Seconds between each message's record time and its order's own instant.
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
e AS (SELECT *, CASE WHEN regexp_full_match(order_date,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN coalesce(try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                       try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END AS ev FROM d)
SELECT "partition", "offset", order_id, (epoch_us("timestamp") - epoch_us(ev)) / 1e6 AS lag_seconds FROM e WHERE ev IS NOT NULL
