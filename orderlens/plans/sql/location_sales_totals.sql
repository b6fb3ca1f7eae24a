-- Net and gross totals per delivery location.
SELECT location,
       count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount,
       sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price,
       count(*) AS gross_sales_amount, sum(price) AS gross_sales_price
FROM (SELECT DISTINCT * FROM order_rows) GROUP BY location
