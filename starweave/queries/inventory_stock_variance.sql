-- Stock moves against units sold per product; lines with an unknown figure are only counted.
WITH lines AS (
  SELECT u.product_sku, CAST(r.stock_before AS BIGINT) AS opening, CAST(r.stock_after AS BIGINT) AS closing, CAST(r.quantity_sold AS BIGINT) AS sold,
         CAST(r.unit_cost AS DECIMAL(18, 2)) AS cost
  FROM retail_lines r POSITIONAL JOIN (SELECT * FROM {sales_sources_union} WHERE source = 'database') u
  UNION ALL
  SELECT u.product_sku, CASE WHEN NOT isnan(stock_start) THEN CAST(trunc(stock_start) AS BIGINT) END,
         CASE WHEN NOT isnan(stock_end) THEN CAST(trunc(stock_end) AS BIGINT) END,
         CASE WHEN NOT isnan(quantity_sold) THEN CAST(trunc(quantity_sold) AS BIGINT) END,
         CASE WHEN NOT isnan(unit_cost) THEN CAST(round(CAST(CAST(unit_cost AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END
  FROM workbook_lines w POSITIONAL JOIN (SELECT * FROM {sales_sources_union} WHERE source = 'workbook') u
), gaps AS (SELECT *, opening - closing - sold AS gap FROM lines)
SELECT product_sku, count(*) AS lines, count(*) FILTER (gap IS NULL) AS unknown_lines,
       CAST(coalesce(sum(sold) FILTER (gap IS NOT NULL), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(opening - closing) FILTER (gap IS NOT NULL), 0) AS BIGINT) AS stock_drop,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS unexplained_units, count(*) FILTER (gap <> 0) AS variance_lines,
       coalesce(sum(gap * coalesce(cost, 0)), 0) AS unexplained_cost
FROM gaps GROUP BY product_sku
