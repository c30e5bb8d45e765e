-- Source total against loaded plus rejected.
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
tagged AS (
  SELECT *, CASE WHEN sale_date IS NULL THEN 'bad_date'
                 WHEN sale_date < DATE '2020-01-01' OR sale_date > DATE '2030-12-31' THEN 'outside_calendar'
                 WHEN customer_id IS NULL THEN 'missing_customer'
                 WHEN product_sku IS NULL THEN 'missing_product' END AS reason
  FROM u
)
SELECT CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS loaded_rows,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_rows,
       CAST(coalesce(sum(net_amount), 0) AS DECIMAL(38, 2)) AS source_net_amount,
       CAST(coalesce(sum(net_amount) FILTER (WHERE reason IS NULL), 0) AS DECIMAL(38, 2)) AS loaded_net_amount,
       CAST(coalesce(sum(net_amount) FILTER (WHERE reason IS NOT NULL), 0) AS DECIMAL(38, 2)) AS rejected_net_amount,
       CAST(coalesce(sum(net_amount), 0) - coalesce(sum(net_amount) FILTER (WHERE reason IS NULL), 0)
            - coalesce(sum(net_amount) FILTER (WHERE reason IS NOT NULL), 0) AS DECIMAL(38, 2)) AS difference
FROM tagged
