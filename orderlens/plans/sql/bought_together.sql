-- Per product, the ten other products that the most of its customers bought.
WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM order_rows
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND lower(status) = 'created'),
shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared_customers DESC, other_product_id) AS rank,
       other_product_id, shared_customers
FROM shared QUALIFY rank <= 10
