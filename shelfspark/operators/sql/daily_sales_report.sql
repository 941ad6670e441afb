-- The daily sales report summary row.
WITH k AS (
  SELECT CAST(printf('%.2f', COALESCE((CAST(SUM(CAST(round(i.unit_price * 1000000) AS BIGINT) * i.quantity) AS DOUBLE) / 1000000.0), 0.0)) AS DOUBLE) AS total_revenue,
         CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS total_orders
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
  WHERE o.order_date >= TIMESTAMP '$report_date 00:00:00'
    AND o.order_date < TIMESTAMP '$report_date 00:00:00' + INTERVAL 1 DAY)
SELECT DATE '$report_date' AS report_date, total_revenue, total_orders,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(printf('%.2f', total_revenue / total_orders) AS DOUBLE) END AS avg_order_value,
       TIMESTAMP '$as_of' AS generated_at
FROM k
