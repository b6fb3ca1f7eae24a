-- Lowest, highest and mean price per product, with priced rows.
SELECT product_id, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       count(price) AS priced_rows
FROM (SELECT DISTINCT * FROM order_rows) GROUP BY product_id
