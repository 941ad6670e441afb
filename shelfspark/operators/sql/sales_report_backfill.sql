-- The daily summary row of every date in a range, empty days included.
WITH cal AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(DATE '$range_first', DATE '$range_last', INTERVAL 1 DAY) t(d)),
k AS (
  SELECT CAST(o.order_date AS DATE) AS report_date, (CAST(SUM(CAST(round(i.unit_price * 1000000) AS BIGINT) * i.quantity) AS DOUBLE) / 1000000.0) AS revenue,
         COUNT(DISTINCT i.order_id) AS orders
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
  WHERE CAST(o.order_date AS DATE) BETWEEN DATE '$range_first' AND DATE '$range_last'
  GROUP BY 1),
r AS (
  SELECT c.report_date, CAST(printf('%.2f', COALESCE(k.revenue, 0.0)) AS DOUBLE) AS total_revenue,
         CAST(COALESCE(k.orders, 0) AS BIGINT) AS total_orders
  FROM cal c LEFT JOIN k USING (report_date))
SELECT report_date, total_revenue, total_orders,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(printf('%.2f', total_revenue / total_orders) AS DOUBLE) END AS avg_order_value,
       TIMESTAMP '$as_of' AS generated_at
FROM r
