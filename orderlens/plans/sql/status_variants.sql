-- Raw status spellings with row counts and whether each is net.
SELECT status, count(*) AS row_count, coalesce(lower(status) = 'created', false) AS is_net
FROM order_rows GROUP BY status
