-- The calendar plus one row per sale date it lacked.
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
cal AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(day(d) AS INTEGER) AS day
  FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
)
SELECT * FROM cal
UNION ALL
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER), d, CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER),
       strftime(d, '%B'), CAST(day(d) AS INTEGER)
FROM (SELECT DISTINCT sale_date AS d FROM u WHERE sale_date IS NOT NULL AND sale_date NOT IN (SELECT full_date FROM cal))
