-- Rows whose price differs from the product's previous row, labelled 'rice' (up) or 'fall'.
SELECT product_id, order_date, CASE WHEN price > previous_price THEN 'rice' ELSE 'fall' END AS change, price
FROM (
  SELECT *, lag(price, 1, 0.0) OVER (
           PARTITION BY product_id
           ORDER BY order_date NULLS FIRST, order_id NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST,
                    location NULLS FIRST, seller_id NULLS FIRST, status NULLS FIRST) AS previous_price
  FROM (SELECT DISTINCT * FROM order_rows))
WHERE price <> previous_price
