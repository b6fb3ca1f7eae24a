-- First and last order date text and row count per product.
SELECT product_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(*) AS orders
FROM (SELECT DISTINCT * FROM order_rows) GROUP BY product_id
