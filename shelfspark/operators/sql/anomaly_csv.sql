-- Anomaly job rows.
WITH lines AS (
  SELECT i.id AS line_id, i.order_id, o.order_date, i.product_id, p.name AS product_name, p.sku, i.quantity,
         CAST(round(i.unit_price * 1000000) AS BIGINT) * i.quantity AS micros, CAST(o.order_date AS DATE) AS sale_date
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
  WHERE o.order_date >= TIMESTAMP '$cutoff'),
qsum AS (
  SELECT product_id, COUNT(*) AS n, CAST(SUM(quantity) AS HUGEINT) AS s1,
         CAST(SUM(CAST(quantity AS HUGEINT) * quantity) AS HUGEINT) AS s2
  FROM lines GROUP BY product_id HAVING COUNT(*) >= 2),
qs AS (
  SELECT product_id, CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) AS mean_quantity,
         sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n - 1 AS DOUBLE))) AS std_quantity
  FROM qsum WHERE n * s2 - s1 * s1 > 0),
scored AS (
  SELECT l.*, qs.mean_quantity, qs.std_quantity, (l.quantity - qs.mean_quantity) / qs.std_quantity AS z_score
  FROM lines l JOIN qs USING (product_id)),
hq AS (
  SELECT order_id, order_date, product_id, product_name, sku, quantity, z_score,
         'High Quantity Order' AS anomaly_type,
         'qty=' || quantity || ' (μ=' || printf('%.1f', mean_quantity) || ', σ=' || printf('%.1f', std_quantity)
           || ', z=' || printf('%.2f', z_score) || ')' AS detail
  FROM scored WHERE z_score > $threshold),
dr AS (
  SELECT sale_date, product_id, ANY_VALUE(product_name) AS product_name, ANY_VALUE(sku) AS sku,
         CAST(SUM(micros) AS HUGEINT) AS m, CAST(SUM(micros) AS DOUBLE) / 1000000.0 AS daily_revenue
  FROM lines GROUP BY sale_date, product_id),
dsum AS (
  SELECT dr.*, COUNT(*) OVER w AS n, SUM(m) OVER w AS s1, SUM(m * m) OVER w AS s2
  FROM dr WINDOW w AS (PARTITION BY product_id)),
ds AS (
  SELECT dsum.*, CAST(s1 AS DOUBLE) / 1000000.0 / CAST(n AS DOUBLE) AS mean,
         sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n - 1 AS DOUBLE))) / 1000000.0 AS std
  FROM dsum WHERE n >= 2),
dz AS (SELECT ds.*, (daily_revenue - mean) / std AS z_score FROM ds WHERE n >= 2 AND std > 0),
sp AS (
  SELECT sale_date, product_id, product_name, sku, daily_revenue, z_score, 'Sales Spike' AS anomaly_type,
         'revenue=$$' || printf('%.2f', daily_revenue) || ' (μ=$$' || printf('%.2f', mean) || ', σ=$$'
           || printf('%.2f', std) || ', z=' || printf('%.2f', z_score) || ')' AS detail
  FROM dz WHERE z_score > $threshold),
ns AS (
  SELECT id AS product_id, name AS product_name, sku, stock_quantity, 'Negative Stock' AS anomaly_type,
         'stock=' || stock_quantity || ' (must be ≥ 0)' AS detail, '$as_of_iso' AS detected_at
  FROM products WHERE stock_quantity < 0),
u AS (
  SELECT order_id, order_date, product_id, product_name, sku, quantity, z_score, anomaly_type, detail,
         'High Quantity Orders' AS anomaly_category, CAST(NULL AS INTEGER) AS stock_quantity,
         CAST(NULL AS VARCHAR) AS detected_at, CAST(NULL AS DATE) AS sale_date, CAST(NULL AS DOUBLE) AS daily_revenue
  FROM hq
  UNION ALL
  SELECT NULL, NULL, product_id, product_name, sku, NULL, NULL, anomaly_type, detail, 'Negative Stock',
         stock_quantity, detected_at, NULL, NULL
  FROM ns
  UNION ALL
  SELECT NULL, NULL, product_id, product_name, sku, NULL, z_score, anomaly_type, detail, 'Sales Spikes',
         NULL, NULL, sale_date, daily_revenue
  FROM sp)
SELECT * FROM u
