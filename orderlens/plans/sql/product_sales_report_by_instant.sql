-- Product sales report with recency by the instant each ISO-8601 order date denotes.
WITH o AS (SELECT DISTINCT * FROM order_rows WHERE product_id IS NOT NULL),
t AS (
  SELECT *, CASE WHEN regexp_full_match(order_date,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN coalesce(try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                          try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))
            END AS ts
  FROM o),
r AS (SELECT *, rank() OVER (PARTITION BY product_id ORDER BY ts DESC NULLS LAST) AS rk FROM t),
s AS (
  SELECT product_id,
         count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount,
         sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price,
         count(*) AS gross_sales_amount,
         sum(price) AS gross_sales_price,
         coalesce(sum(price) FILTER (WHERE rk <= 5) / nullif(count(price) FILTER (WHERE rk <= 5), 0),
                  CASE WHEN count(*) > 1 THEN 0.0 END) AS avg_sales_amount_last_5_selling_days
  FROM r GROUP BY product_id),
l AS (
  SELECT product_id, location,
         row_number() OVER (PARTITION BY product_id ORDER BY count(location) DESC, location ASC NULLS LAST) AS rn
  FROM o GROUP BY product_id, location)
SELECT s.*, l.location AS top_selling_location FROM s JOIN l USING (product_id) WHERE l.rn = 1
