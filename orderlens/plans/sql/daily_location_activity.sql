-- Orders, distinct sellers and distinct products per location and order day.
SELECT location,
       CASE WHEN regexp_full_match(order_date,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN substr(order_date, 1, 10) END AS order_day,
       count(*) AS orders, count(DISTINCT seller_id) AS sellers, count(DISTINCT product_id) AS products
FROM (SELECT DISTINCT * FROM order_rows) GROUP BY 1, 2
