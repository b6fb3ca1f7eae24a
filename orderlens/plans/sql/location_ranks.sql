-- Each product's locations numbered by order count, largest first, ties by name, NULL last.
SELECT product_id, location, count(location) AS location_cnt,
       CAST(row_number() OVER (PARTITION BY product_id
                               ORDER BY count(location) DESC, location ASC NULLS LAST) AS INTEGER) AS top_location
FROM (SELECT DISTINCT * FROM order_rows) GROUP BY product_id, location
