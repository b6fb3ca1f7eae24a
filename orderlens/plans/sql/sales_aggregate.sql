-- Per product: net/gross counts and revenue plus the recent mean price.
WITH r AS (
  SELECT *, rank() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST) AS rk
  FROM (SELECT DISTINCT * FROM order_rows))
SELECT product_id,
       count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount,
       sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price,
       count(*) AS gross_sales_amount,
       sum(price) AS gross_sales_price,
       coalesce(sum(price) FILTER (WHERE rk <= 5) / nullif(count(price) FILTER (WHERE rk <= 5), 0),
                CASE WHEN count(*) > 1 THEN 0.0 END) AS avg_sales_amount_last_5_selling_days
FROM r GROUP BY product_id
