-- Published and full figures of windows that were closed, 20 seconds behind the latest message, before all theirs had come.
WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN decode(value) END AS j
  FROM delayed_messages),
d AS (
  SELECT "partition", "offset", "timestamp", stored_at, j,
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
a AS (SELECT *, max("timestamp") OVER (ORDER BY stored_at, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 20 SECOND AS watermark FROM d),
w AS (SELECT *, date_trunc('minute', "timestamp") - n * INTERVAL 1 MINUTE AS window_start FROM a, range(5) r(n)),
f AS (SELECT *, coalesce(window_start + INTERVAL 5 MINUTE <= watermark, false) AS late FROM w)
SELECT location, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT seller_id) FILTER (WHERE NOT late) AS published_seller_count,
       count(product_id) FILTER (WHERE NOT late) AS published_product_count,
       count(DISTINCT seller_id) AS seller_count, count(product_id) AS product_count
FROM f GROUP BY location, window_start HAVING bool_or(late)
