-- Messages whose record time is behind an earlier message of the same partition.
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(latest_before) - epoch_us("timestamp")) / 1e6 AS behind_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM order_messages)
WHERE latest_before > "timestamp"
