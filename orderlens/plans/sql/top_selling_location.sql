-- Each product's location with the most orders, ties to the smallest name.
SELECT product_id, location AS top_selling_location, location_cnt FROM (
  SELECT product_id, location, count(location) AS location_cnt,
         row_number() OVER (PARTITION BY product_id ORDER BY count(location) DESC, location ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM order_rows) GROUP BY product_id, location)
WHERE rn = 1
