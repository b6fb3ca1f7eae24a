-- Net and gross totals per seller, with distinct products sold.
SELECT seller_id,
       count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount,
       sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price,
       count(*) AS gross_sales_amount, sum(price) AS gross_sales_price,
       count(DISTINCT product_id) AS products
FROM (SELECT DISTINCT * FROM order_rows) GROUP BY seller_id
