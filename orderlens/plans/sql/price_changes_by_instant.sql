-- Price-change log ordered by the instant of each order date (unparsable and NULL first).
SELECT product_id, order_date, CASE WHEN price > previous_price THEN 'rice' ELSE 'fall' END AS change, price
FROM (
  SELECT *, lag(price, 1, 0.0) OVER (
           PARTITION BY product_id
           ORDER BY ts NULLS FIRST, order_id NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST,
                    location NULLS FIRST, order_date NULLS FIRST, seller_id NULLS FIRST, status NULLS FIRST) AS previous_price
  FROM (SELECT *, CASE WHEN regexp_full_match(order_date,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN coalesce(try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                       try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END AS ts FROM (SELECT DISTINCT * FROM order_rows)))
WHERE price <> previous_price
