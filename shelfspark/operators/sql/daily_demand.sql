-- Gap-filled daily units per sold product.
WITH daily AS (
  SELECT i.product_id, CAST(o.order_date AS DATE) AS sale_date, CAST(SUM(i.quantity) AS BIGINT) AS units_sold
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
  WHERE o.order_date >= TIMESTAMP '$cutoff'
  GROUP BY ALL),
bounds AS (SELECT MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM daily),
cal AS (SELECT CAST(t.d AS DATE) AS sale_date FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) t(d)
        WHERE bounds.lo IS NOT NULL),
prods AS (SELECT DISTINCT d.product_id, p.name AS product_name, p.sku FROM daily d JOIN products p ON d.product_id = p.id),
dense AS (
  SELECT c.sale_date, COALESCE(d.units_sold, 0) AS units_sold, pr.product_id, pr.product_name, pr.sku
  FROM prods pr CROSS JOIN cal c LEFT JOIN daily d ON d.product_id = pr.product_id AND d.sale_date = c.sale_date)
SELECT sale_date, CAST(units_sold AS BIGINT) AS units_sold, product_id, product_name, sku FROM dense
