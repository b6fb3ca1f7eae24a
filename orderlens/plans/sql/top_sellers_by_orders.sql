-- The 100 sellers with the most rows, with their distinct locations.
SELECT CAST(row_number() OVER (ORDER BY orders DESC, seller_id) AS INTEGER) AS position, seller_id, orders, locations
FROM (SELECT seller_id, count(*) AS orders, count(DISTINCT location) AS locations
      FROM (SELECT DISTINCT * FROM order_rows) WHERE seller_id IS NOT NULL GROUP BY seller_id)
QUALIFY position <= 100
