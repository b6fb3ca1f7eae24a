-- Per ordered product: brand, category, totals and top location.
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
a AS (SELECT productid, min(brandname) AS brandname, min(categoryname) AS categoryname
      FROM c WHERE productid IS NOT NULL GROUP BY productid),
o AS (SELECT DISTINCT * FROM order_rows WHERE product_id IS NOT NULL),
s AS (SELECT product_id, count(*) FILTER (WHERE lower(status) = 'created') AS net_sales_amount,
       sum(price) FILTER (WHERE lower(status) = 'created') AS net_sales_price,
       count(*) AS gross_sales_amount, sum(price) AS gross_sales_price FROM o GROUP BY product_id),
l AS (SELECT product_id, location, row_number() OVER (PARTITION BY product_id
             ORDER BY count(location) DESC, location ASC NULLS LAST) AS rn
      FROM o GROUP BY product_id, location)
SELECT s.product_id, a.brandname, a.categoryname, s.net_sales_amount, s.net_sales_price,
       s.gross_sales_amount, s.gross_sales_price, l.location AS top_selling_location
FROM s JOIN l ON s.product_id = l.product_id AND l.rn = 1 LEFT JOIN a ON s.product_id = a.productid
