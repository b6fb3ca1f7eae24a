-- Per customer: distinct orders, rows and net revenue.
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS row_count,
       sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price
FROM (SELECT DISTINCT * FROM order_rows) WHERE customer_id IS NOT NULL GROUP BY customer_id
