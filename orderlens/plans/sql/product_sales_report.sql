-- Product sales report over order_rows: per non-NULL product, net/gross counts and
-- revenue, mean price of rows with fewer than 5 strictly newer rows, top location.
WITH o AS (SELECT DISTINCT * FROM order_rows),
r AS (
  SELECT *, rank() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST) AS rk
  FROM o WHERE product_id IS NOT NULL),
s AS (
  SELECT product_id,
         count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount,
         sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price,
         count(*) AS gross_sales_amount,
         sum(price) AS gross_sales_price,
         coalesce(sum(price) FILTER (WHERE rk <= 5) / nullif(count(price) FILTER (WHERE rk <= 5), 0),
                  CASE WHEN count(*) > 1 THEN 0.0 END) AS avg_sales_amount_last_5_selling_days
  FROM r GROUP BY product_id),
l AS (
  SELECT product_id, location,
         row_number() OVER (PARTITION BY product_id
                            ORDER BY count(location) DESC, location ASC NULLS LAST) AS rn
  FROM o WHERE product_id IS NOT NULL GROUP BY product_id, location)
SELECT s.*, l.location AS top_selling_location
FROM s JOIN l USING (product_id) WHERE l.rn = 1
