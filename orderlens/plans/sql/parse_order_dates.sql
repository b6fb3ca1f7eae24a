-- Every order row's id and date text with the instant the text denotes.
SELECT order_id, order_date, CASE WHEN regexp_full_match(order_date,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN coalesce(try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                       try_strptime(replace(order_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END AS order_ts FROM order_rows
