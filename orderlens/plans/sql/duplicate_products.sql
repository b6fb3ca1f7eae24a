-- Ids whose records share a brand and four fifths of their names' words, directly or through others.
WITH RECURSIVE p AS (SELECT CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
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
n AS (SELECT DISTINCT productid, brandname, list_sort(list_distinct(list_filter(string_split(lower(productname), ' '), lambda x: x <> ''))) AS words
      FROM c WHERE productid IS NOT NULL AND brandname IS NOT NULL AND productname IS NOT NULL),
l AS (SELECT DISTINCT a.productid AS a, b.productid AS b FROM n a JOIN n b ON a.brandname = b.brandname AND a.productid <> b.productid
      WHERE len(a.words) > 0 AND len(b.words) > 0
        AND 5 * len(list_intersect(a.words, b.words)) >= 4 * len(list_distinct(list_concat(a.words, b.words)))),
g AS (SELECT a AS productid, a AS reached FROM l UNION SELECT g.productid, l.b FROM g JOIN l ON g.reached = l.a)
SELECT productid, min(reached) AS main_productid FROM g GROUP BY productid
