-- Raw order lines under the declared order schema, with the file reader's rules.
WITH p AS (SELECT CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
      FROM order_files WHERE trim(line, ' '||chr(9)||chr(13)||chr(10)) <> ''),
e AS (SELECT CASE WHEN j IS NULL THEN [CAST(NULL AS JSON)]
                  WHEN json_type(j) = 'OBJECT' THEN [j]
                  WHEN json_type(j) = 'ARRAY'
                       AND len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0
                    THEN json_extract(j, '$[*]')
                  ELSE [CAST(NULL AS JSON)] END AS items
      FROM p),
r AS (SELECT unnest(items) AS o FROM e)
SELECT json_extract_string(o, '$.customer_id') AS customer_id, json_extract_string(o, '$.location') AS location,
       json_extract_string(o, '$.order_date') AS order_date, json_extract_string(o, '$.order_id') AS order_id,
       CASE WHEN json_type(o, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract_string(o, '$.price') AS DOUBLE)
            WHEN json_type(o, '$.price') = 'VARCHAR' AND json_extract_string(o, '$.price') = 'NaN'
              THEN CAST('NaN' AS DOUBLE) END AS price,
       json_extract_string(o, '$.product_id') AS product_id, json_extract_string(o, '$.seller_id') AS seller_id,
       json_extract_string(o, '$.status') AS status
FROM r
