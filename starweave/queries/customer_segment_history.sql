-- A customer's segment by sale day, with runs of equal days merged into dated versions.
WITH counts AS (
  SELECT customer_id, sale_date, customer_segment, count(*) AS n FROM {sales_sources_union}
  WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND customer_segment IS NOT NULL GROUP BY ALL
), days AS (
  SELECT customer_id, sale_date, customer_segment FROM counts
  QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY n DESC, customer_segment) = 1
), starts AS (
  SELECT * FROM days
  QUALIFY lag(customer_segment) OVER (PARTITION BY customer_id ORDER BY sale_date) IS DISTINCT FROM customer_segment
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_segment, sale_date AS valid_from,
       CAST(lead(sale_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date)
