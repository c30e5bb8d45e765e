-- Customers by month of first purchase who are active in each later month, and what they spend there.
WITH monthly AS (
  SELECT customer_id, CAST(date_trunc('month', full_date) AS DATE) AS active_month, sum(net_amount) AS net
  FROM {sales_star_join} WHERE quantity > 0 GROUP BY ALL
), placed AS (SELECT *, min(active_month) OVER (PARTITION BY customer_id) AS cohort_month FROM monthly),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM placed GROUP BY cohort_month),
grid AS (
  SELECT *, CAST(unnest(generate_series(cohort_month, (SELECT max(active_month) FROM placed), INTERVAL 1 MONTH)) AS DATE) AS active_month FROM cohorts
)
SELECT g.cohort_month, g.active_month, CAST(datediff('month', g.cohort_month, g.active_month) AS INTEGER) AS months_since, any_value(cohort_customers) AS cohort_customers,
       count(p.customer_id) AS active_customers, count(p.customer_id) / any_value(cohort_customers) AS retention, coalesce(sum(net), 0) AS net_amount
FROM grid g LEFT JOIN placed p ON p.cohort_month = g.cohort_month AND p.active_month = g.active_month GROUP BY g.cohort_month, g.active_month
