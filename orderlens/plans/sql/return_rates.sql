-- Placed and returned rows per product and the share returned.
SELECT product_id,
       count(*) FILTER (WHERE lower(status) = 'created') AS created_orders,
       count(*) FILTER (WHERE lower(status) = 'returned') AS returned_orders,
       CAST(count(*) FILTER (WHERE lower(status) = 'returned') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE lower(status) = 'created'), 0) AS return_rate
FROM (SELECT DISTINCT * FROM order_rows) GROUP BY product_id
