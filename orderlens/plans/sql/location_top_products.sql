-- Each location's three most-ordered products.
SELECT location, CAST(position AS INTEGER) AS position, product_id, orders FROM (
  SELECT location, product_id, count(*) AS orders,
         row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, product_id) AS position
  FROM (SELECT DISTINCT * FROM order_rows) WHERE product_id IS NOT NULL GROUP BY location, product_id)
WHERE position <= 3
