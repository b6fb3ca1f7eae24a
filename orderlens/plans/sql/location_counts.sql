-- Orders per (location, product) over distinct order rows; a NULL location counts 0.
SELECT location, product_id, count(location) AS location_cnt
FROM (SELECT DISTINCT * FROM order_rows) GROUP BY location, product_id
