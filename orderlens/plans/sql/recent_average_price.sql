-- Mean price of rows with fewer than 5 strictly newer rows of their product.
WITH r AS (
  SELECT product_id, price,
         rank() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST) AS rk
  FROM (SELECT DISTINCT * FROM order_rows))
SELECT product_id,
       coalesce(sum(price) FILTER (WHERE rk <= 5) / nullif(count(price) FILTER (WHERE rk <= 5), 0),
                CASE WHEN count(*) > 1 THEN 0.0 END) AS avg_sales_amount_last_5_selling_days
FROM r GROUP BY product_id
