-- Every date from the first to the last sale of the lookback.
WITH daily AS (
  SELECT i.product_id, CAST(o.order_date AS DATE) AS sale_date, CAST(SUM(i.quantity) AS BIGINT) AS units_sold
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
  WHERE o.order_date >= TIMESTAMP '$cutoff'
  GROUP BY ALL),
bounds AS (SELECT MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM daily)
SELECT CAST(t.d AS DATE) AS sale_date FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) t(d)
WHERE bounds.lo IS NOT NULL
