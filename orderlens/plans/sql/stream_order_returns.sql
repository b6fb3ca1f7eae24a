-- Placed orders with their returns within 14 days; without one, those whose period ended a day before the latest row.
WITH t AS (
  SELECT order_id, lower(status) AS status, CAST(order_date AS TIMESTAMPTZ) AS at_ FROM order_rows
  WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
         AND try_cast(substr(order_date, 1, 19) AS TIMESTAMP) IS NOT NULL),
placed AS (SELECT DISTINCT order_id, at_ AS placed_at FROM t WHERE status = 'created' AND order_id IS NOT NULL),
returned AS (SELECT DISTINCT order_id, at_ AS returned_at FROM t WHERE status = 'returned')
SELECT p.order_id, placed_at, returned_at
FROM placed p LEFT JOIN returned r ON p.order_id = r.order_id AND returned_at BETWEEN placed_at AND placed_at + INTERVAL 14 DAY
WHERE returned_at IS NOT NULL OR placed_at + INTERVAL 14 DAY < (SELECT max(at_) - INTERVAL 1 DAY FROM t)
