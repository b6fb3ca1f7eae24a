-- Net and gross totals per brand (smallest brand of the product), with distinct products.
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
a AS (SELECT productid, min(brandname) AS brandname FROM c WHERE productid IS NOT NULL GROUP BY productid)
SELECT a.brandname, count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount,
       sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price,
       count(*) AS gross_sales_amount, sum(price) AS gross_sales_price, count(DISTINCT o.product_id) AS products
FROM (SELECT DISTINCT * FROM order_rows) o LEFT JOIN a ON o.product_id = a.productid
GROUP BY a.brandname
