-- Every message decoded leniently into the eight order fields (non-objects give NULLs).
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
  FROM m)
SELECT "partition", "offset", customer_id, location, order_date, order_id, price, product_id, seller_id, status FROM d
