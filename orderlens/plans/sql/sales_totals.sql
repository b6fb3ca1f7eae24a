-- Net and gross order counts and revenue per product over distinct order rows.
SELECT product_id,
       count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount,
       sum(CASE WHEN lower(status) = 'created' THEN price ELSE 0.0 END) AS net_sales_price,
       count(*) AS gross_sales_amount,
       sum(price) AS gross_sales_price
FROM (SELECT DISTINCT * FROM order_rows)
GROUP BY product_id
