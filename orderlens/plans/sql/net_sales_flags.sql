-- Every order row with the revenue and count it adds to net totals.
SELECT *,
       CASE WHEN lower(status) = 'created' THEN price ELSE 0.0 END AS net_sales_price,
       CAST(CASE WHEN lower(status) = 'created' THEN 1 ELSE 0 END AS INTEGER) AS net_sales_amount
FROM order_rows
