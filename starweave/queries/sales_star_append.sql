-- Accepted database sales by year of registration; keys number customers and products by first year, then by id.
WITH lines AS (
  SELECT substr(r.registered_utc, 1, 4) AS batch, u.*
  FROM (SELECT *, row_number() OVER () AS i FROM retail_lines) r
  POSITIONAL JOIN (SELECT * FROM {sales_sources_union} WHERE source = 'database') u
), accepted AS (
  SELECT * FROM lines WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' AND customer_id IS NOT NULL AND product_sku IS NOT NULL
), customer AS (
  SELECT customer_id, CAST(row_number() OVER (ORDER BY min(batch), customer_id) AS INTEGER) AS customer_sk FROM accepted GROUP BY customer_id
), product AS (
  SELECT product_sku, CAST(row_number() OVER (ORDER BY min(batch), product_sku) AS INTEGER) AS product_sk FROM accepted GROUP BY product_sku
)
SELECT batch, transaction_id, CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_sk, customer_sk, product_sk, quantity, unit_price, net_amount
FROM accepted JOIN customer USING (customer_id) JOIN product USING (product_sku)
