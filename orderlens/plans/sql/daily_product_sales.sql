-- Net and gross totals per product and the order day as written.
SELECT product_id,
       CASE WHEN regexp_full_match(order_date,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN substr(order_date, 1, 10) END AS order_day,
       count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount,
       sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price,
       count(*) AS gross_sales_amount, sum(price) AS gross_sales_price
FROM (SELECT DISTINCT * FROM order_rows) GROUP BY 1, 2
