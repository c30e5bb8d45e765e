-- Pairs of products that share a transaction, returns left out.
WITH items AS (
  SELECT DISTINCT transaction_id, product_sku FROM {sales_sources_union}
  WHERE source = 'database' AND quantity > 0 AND product_sku IS NOT NULL
), holding AS (SELECT product_sku, count(*) AS n FROM items GROUP BY product_sku),
pairs AS (
  SELECT a.product_sku AS product_a, b.product_sku AS product_b, count(*) AS baskets_together
  FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_sku < b.product_sku GROUP BY ALL
)
SELECT product_a, product_b, baskets_together, baskets_together / a.n AS confidence_a_b, baskets_together / b.n AS confidence_b_a,
       baskets_together * (SELECT count(DISTINCT transaction_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN holding a ON a.product_sku = product_a JOIN holding b ON b.product_sku = product_b
