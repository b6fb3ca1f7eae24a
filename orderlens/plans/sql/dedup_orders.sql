-- Distinct order rows.
SELECT DISTINCT * FROM order_rows
