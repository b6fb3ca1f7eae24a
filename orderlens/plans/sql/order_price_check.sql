-- Each order message's price against that of its product's latest order at or before the message's time.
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
h AS (
  SELECT product_id, order_id, price, CAST(order_date AS TIMESTAMPTZ) AS since FROM order_rows
  WHERE product_id IS NOT NULL AND price IS NOT NULL
    AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
    AND try_cast(substr(order_date, 1, 19) AS TIMESTAMP) IS NOT NULL),
latest AS (
  SELECT product_id, since, arg_max(price, (coalesce(order_id, ''), price)) AS known_price FROM h GROUP BY product_id, since)
SELECT d."partition", d."offset", d.product_id, d.price, l.known_price, l.since AS known_since, d.price - l.known_price AS price_difference
FROM d ASOF LEFT JOIN latest l ON d.product_id = l.product_id AND CAST(d."timestamp" AS TIMESTAMPTZ) >= l.since
WHERE d.product_id IS NOT NULL
