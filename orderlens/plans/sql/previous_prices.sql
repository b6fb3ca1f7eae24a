-- Every distinct row with the price of its product's previous row (0.0 before the first).
SELECT *, lag(price, 1, 0.0) OVER (
         PARTITION BY product_id
         ORDER BY order_date NULLS FIRST, order_id NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST,
                  location NULLS FIRST, seller_id NULLS FIRST, status NULLS FIRST) AS previous_price
FROM (SELECT DISTINCT * FROM order_rows)
