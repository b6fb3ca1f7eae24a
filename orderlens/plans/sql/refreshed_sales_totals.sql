-- Totals after the merge of the products whose orders it changed.
WITH merged AS (SELECT customer_id, location, order_date, order_id, price, product_id, seller_id, status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
            order_date DESC NULLS LAST, status DESC NULLS LAST, price DESC NULLS LAST, location DESC NULLS LAST,
            seller_id DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
  FROM (SELECT * FROM order_state UNION ALL BY NAME SELECT * FROM order_updates) WHERE order_id IS NOT NULL)
WHERE rn = 1),
changed AS (
  SELECT n.product_id AS new_id, o.product_id AS old_id, o.order_id IS NOT NULL AS known
  FROM merged n LEFT JOIN order_state o ON n.order_id = o.order_id
  WHERE o.order_id IS NULL OR (n.customer_id, n.location, n.order_date, n.price, n.product_id, n.seller_id, n.status)
        IS DISTINCT FROM (o.customer_id, o.location, o.order_date, o.price, o.product_id, o.seller_id, o.status)),
touched AS (SELECT new_id AS product_id FROM changed UNION SELECT old_id FROM changed WHERE known)
SELECT t.product_id,
       count(*) FILTER (WHERE lower(m.status) = 'created') AS net_sales_amount,
       sum(CASE WHEN m.order_id IS NULL THEN NULL WHEN lower(m.status) = 'created' THEN m.price ELSE 0.0 END) AS net_sales_price,
       count(m.order_id) AS gross_sales_amount,
       sum(m.price) AS gross_sales_price
FROM touched t LEFT JOIN merged m ON t.product_id IS NOT DISTINCT FROM m.product_id
GROUP BY t.product_id
