-- Order ids with two or more distinct rows, and their distinct statuses.
SELECT order_id, count(*) AS versions, count(DISTINCT status) AS statuses
FROM (SELECT DISTINCT * FROM order_rows) WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
