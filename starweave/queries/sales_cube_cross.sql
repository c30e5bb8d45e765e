-- Measures over every combination of category, segment and year.
WITH u AS (
  SELECT 'database' AS source, CAST(transaction_id AS VARCHAR) AS transaction_id,
         CASE WHEN regexp_matches(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS sale_date,
         nullif(regexp_replace(customer_id, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '') AS customer_id, nullif(regexp_replace(customer_name, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '') AS customer_name, nullif(regexp_replace(customer_segment, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '') AS customer_segment, nullif(regexp_replace(product_sku, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '') AS product_sku, nullif(regexp_replace(product_name, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '') AS product_name, nullif(regexp_replace(category, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '') AS category, nullif(regexp_replace(brand, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '') AS brand,
         CAST(quantity_sold AS INTEGER) AS quantity, CAST(unit_price AS DECIMAL(18, 2)) AS unit_price,
         TRY_CAST(line_total AS DECIMAL(18, 2)) AS net_amount
  FROM retail_lines
  UNION ALL
  SELECT 'workbook', source_file || ':' || CAST(sheet_row AS VARCHAR), sale_date,
         nullif(regexp_replace(customer_id, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''), nullif(regexp_replace(customer_name, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''), nullif(regexp_replace(customer_segment, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''), nullif(regexp_replace(product_sku, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''), nullif(regexp_replace(product_name, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''), nullif(regexp_replace(category, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''), nullif(regexp_replace(brand, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''),
         CASE WHEN NOT isnan(quantity_sold) THEN TRY_CAST(trunc(quantity_sold) AS INTEGER) END,
         CASE WHEN NOT isnan(unit_price) THEN TRY_CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END, CASE WHEN NOT isnan(net_amount) THEN TRY_CAST(round(CAST(CAST(net_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END
  FROM workbook_lines
),
cust AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_name NULLS FIRST, customer_segment NULLS FIRST) AS INTEGER) AS customer_sk,
         customer_id, customer_name, customer_segment
  FROM (SELECT DISTINCT customer_id, customer_name, customer_segment FROM u WHERE customer_id IS NOT NULL)
),
prod AS (
  SELECT CAST(row_number() OVER (ORDER BY product_sku NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, brand NULLS FIRST) AS INTEGER) AS product_sk,
         product_sku, product_name, category, brand
  FROM (SELECT DISTINCT product_sku, product_name, category, brand FROM u WHERE product_sku IS NOT NULL)
),
tagged AS (
  SELECT *, CASE WHEN sale_date IS NULL THEN 'bad_date'
                 WHEN sale_date < DATE '2020-01-01' OR sale_date > DATE '2030-12-31' THEN 'outside_calendar'
                 WHEN customer_id IS NULL THEN 'missing_customer'
                 WHEN product_sku IS NULL THEN 'missing_product' END AS reason
  FROM u
),
cal AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(day(d) AS INTEGER) AS day
  FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
),
keyed AS (
  SELECT t.transaction_id, CAST(year(t.sale_date) * 10000 + month(t.sale_date) * 100 + day(t.sale_date) AS INTEGER) AS date_sk,
         c.customer_sk, p.product_sk, t.quantity, t.unit_price, t.net_amount
  FROM tagged t
  JOIN (SELECT customer_id, min(customer_sk) AS customer_sk FROM cust GROUP BY customer_id) c ON t.customer_id = c.customer_id
  JOIN (SELECT product_sku, min(product_sk) AS product_sk FROM prod GROUP BY product_sku) p ON t.product_sku = p.product_sku
  WHERE t.reason IS NULL
), fact AS (
  SELECT CAST(row_number() OVER (ORDER BY transaction_id NULLS FIRST, date_sk NULLS FIRST, customer_sk NULLS FIRST,
         product_sk NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, net_amount NULLS FIRST) AS BIGINT) AS sale_sk,
         transaction_id, date_sk, customer_sk, product_sk, quantity, unit_price, net_amount
  FROM keyed
),
star AS (
  SELECT f.sale_sk, f.transaction_id, cal.full_date, cal.year, cal.month, cal.month_name, cal.day,
         cust.customer_id, cust.customer_name, cust.customer_segment,
         prod.product_sku, prod.product_name, prod.category, prod.brand, f.quantity, f.unit_price, f.net_amount
  FROM fact f JOIN cal ON f.date_sk = cal.date_sk JOIN cust ON f.customer_sk = cust.customer_sk
  JOIN prod ON f.product_sk = prod.product_sk
)
SELECT category, customer_segment, year, CAST(grouping(category) * 4 + grouping(customer_segment) * 2 + grouping(year) AS INTEGER) AS grouping_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(unit_price) AS DECIMAL(28, 2)) AS total_unit_price,
       CAST(sum(net_amount) AS DECIMAL(28, 2)) AS total_net_amount
FROM star GROUP BY CUBE (category, customer_segment, year)
