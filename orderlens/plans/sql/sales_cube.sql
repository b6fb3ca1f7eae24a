-- Net sales and distinct customers by category, location and month, with all subtotals.
WITH p AS (SELECT CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
      FROM product_files WHERE trim(line, ' '||chr(9)||chr(13)||chr(10)) <> ''),
e AS (SELECT CASE WHEN j IS NULL THEN [CAST(NULL AS JSON)]
                  WHEN json_type(j) = 'OBJECT' THEN [j]
                  WHEN json_type(j) = 'ARRAY'
                       AND len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0
                    THEN json_extract(j, '$[*]')
                  ELSE [CAST(NULL AS JSON)] END AS items
      FROM p),
r AS (SELECT unnest(items) AS o FROM e),
c AS (SELECT json_extract_string(o, '$.brandname') AS brandname, json_extract_string(o, '$.categoryname') AS categoryname,
             json_extract_string(o, '$.productid') AS productid, json_extract_string(o, '$.productname') AS productname
      FROM r),
a AS (SELECT productid, min(categoryname) AS categoryname FROM c WHERE productid IS NOT NULL GROUP BY productid),
s AS (SELECT categoryname, location, price, customer_id,
             CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                   AND try_cast(substr(order_date, 1, 19) AS TIMESTAMP) IS NOT NULL THEN substr(order_date, 1, 7) END AS order_month
      FROM (SELECT DISTINCT * FROM order_rows) o LEFT JOIN a ON o.product_id = a.productid WHERE lower(status) = 'created')
SELECT grouping(categoryname) = 1 AS all_categories, grouping(location) = 1 AS all_locations, grouping(order_month) = 1 AS all_months,
       categoryname, location, order_month, count(*) AS net_sales_amount, sum(price) AS net_sales_price, count(DISTINCT customer_id) AS customers
FROM s GROUP BY CUBE (categoryname, location, order_month)
