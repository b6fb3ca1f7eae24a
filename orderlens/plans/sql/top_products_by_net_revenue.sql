-- The 100 products with the highest net revenue.
SELECT CAST(row_number() OVER (ORDER BY net_sales_price DESC NULLS LAST, product_id) AS INTEGER) AS position,
       product_id, net_sales_price, net_sales_amount
FROM (SELECT product_id, sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price,
             count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount
      FROM (SELECT DISTINCT * FROM order_rows) WHERE product_id IS NOT NULL GROUP BY product_id)
QUALIFY position <= 100
