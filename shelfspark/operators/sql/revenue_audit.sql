-- Orders, entered totals and line revenue per month and status.
WITH l AS (
  SELECT i.order_id, SUM(i.quantity * i.unit_price) AS revenue
  FROM order_items i JOIN products p ON i.product_id = p.id GROUP BY ALL)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       COALESCE(NULLIF(lower(trim(o.status)), ''), 'unknown') AS status, COUNT(*) AS orders,
       SUM(o.total_amount) AS entered_total, COALESCE(SUM(l.revenue), 0.0) AS line_revenue
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
GROUP BY 1, 2
