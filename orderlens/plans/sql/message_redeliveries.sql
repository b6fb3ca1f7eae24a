-- Message values delivered two or more times, with copies and first record time.
SELECT decode(value) AS value_text, count(*) AS copies, min("timestamp") AS first_timestamp
FROM order_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
