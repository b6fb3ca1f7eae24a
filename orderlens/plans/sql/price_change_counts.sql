-- Per product with a change: how many times its price rose and fell.
SELECT product_id, count(*) FILTER (WHERE price > previous_price) AS rises,
       count(*) FILTER (WHERE price < previous_price OR (price <> previous_price AND NOT price > previous_price)) AS falls
FROM (
  SELECT *, lag(price, 1, 0.0) OVER (
           PARTITION BY product_id
           ORDER BY order_date NULLS FIRST, order_id NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST,
                    location NULLS FIRST, seller_id NULLS FIRST, status NULLS FIRST) AS previous_price
  FROM (SELECT DISTINCT * FROM order_rows))
WHERE price <> previous_price
GROUP BY product_id
