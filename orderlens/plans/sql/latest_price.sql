-- Each product's newest priced row: greatest date text, then order id, then price.
SELECT product_id, order_date, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
              ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST, price DESC) AS rn
  FROM (SELECT DISTINCT * FROM order_rows) WHERE price IS NOT NULL AND product_id IS NOT NULL)
WHERE rn = 1
