-- Distinct rows unfit for sales reporting, with the first failing rule.
SELECT * FROM (
  SELECT *, CASE
    WHEN product_id IS NULL OR regexp_full_match(product_id, '\s*') THEN 'no_product'
    WHEN price IS NULL THEN 'no_price'
    WHEN isnan(price) OR price <= 0 THEN 'bad_price'
    WHEN order_date IS NULL OR NOT regexp_full_match(order_date,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN 'bad_date'
  END AS reason
  FROM (SELECT DISTINCT * FROM order_rows))
WHERE reason IS NOT NULL
