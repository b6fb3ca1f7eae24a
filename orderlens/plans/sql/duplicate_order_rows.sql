-- Rows occurring two or more times, with their number of copies.
SELECT *, count(*) AS copies FROM order_rows GROUP BY ALL HAVING count(*) >= 2
