-- Business keys with more than one dimension row.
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
)
SELECT 'customer' AS entity, customer_id AS business_key, CAST(count(*) AS BIGINT) AS members FROM cust GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_sku, CAST(count(*) AS BIGINT) FROM prod GROUP BY product_sku HAVING count(*) > 1
