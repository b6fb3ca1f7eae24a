-- Customers by the month of their first order, and how many of them order in each later month.
WITH placed AS (
  SELECT DISTINCT customer_id, substr(order_date, 1, 7) AS order_month FROM order_rows
  WHERE customer_id IS NOT NULL AND lower(status) = 'created'
    AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
    AND try_cast(substr(order_date, 1, 19) AS TIMESTAMP) IS NOT NULL),
cohorts AS (SELECT customer_id, min(order_month) AS cohort_month FROM placed GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, order_month, cohort_customers, count(*) AS active_customers, count(*) / cohort_customers AS retention_rate
FROM placed JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_customers
