-- The newest row of each order id, ties by status, price, location, seller, customer, product (greatest, NULL lowest).
SELECT customer_id, location, order_date, order_id, price, product_id, seller_id, status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
            order_date DESC NULLS LAST, status DESC NULLS LAST, price DESC NULLS LAST, location DESC NULLS LAST,
            seller_id DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM order_rows) WHERE order_id IS NOT NULL)
WHERE rn = 1
