-- Per product: orders placed and later returned, with mean and longest days between the two.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(order_date,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN coalesce(try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                       try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END AS ts FROM (SELECT DISTINCT * FROM order_rows) WHERE order_id IS NOT NULL),
p AS (SELECT order_id, product_id,
             min(ts) FILTER (WHERE lower(status) = 'created') AS placed,
             min(ts) FILTER (WHERE lower(status) = 'returned') AS returned
      FROM o GROUP BY order_id, product_id)
SELECT product_id, count(*) AS returned_orders,
       avg((epoch_us(returned) - epoch_us(placed)) / 86400e6) AS avg_days_to_return,
       max((epoch_us(returned) - epoch_us(placed)) / 86400e6) AS max_days_to_return
FROM p WHERE placed IS NOT NULL AND returned IS NOT NULL AND returned >= placed
GROUP BY product_id
