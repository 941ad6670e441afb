-- Units per product and sale day in the lookback, days with sales only.
WITH daily AS (
  SELECT i.product_id, CAST(o.order_date AS DATE) AS sale_date, CAST(SUM(i.quantity) AS BIGINT) AS units_sold
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
  WHERE o.order_date >= TIMESTAMP '$cutoff'
  GROUP BY ALL),
bounds AS (SELECT MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM daily)
SELECT d.sale_date, d.product_id, p.name AS product_name, p.sku, d.units_sold
FROM daily d JOIN products p ON d.product_id = p.id
