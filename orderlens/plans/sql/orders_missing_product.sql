-- Ordered product ids absent from the catalogue, with their distinct order rows.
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
      FROM r)
SELECT product_id, count(*) AS order_rows FROM (SELECT DISTINCT * FROM order_rows)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT productid FROM c WHERE productid IS NOT NULL)
GROUP BY product_id
