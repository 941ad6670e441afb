-- Units and revenue per product over one day.
SELECT i.product_id, p.name AS product_name, p.sku, CAST(SUM(i.quantity) AS BIGINT) AS units_sold,
       (CAST(SUM(CAST(round(i.unit_price * 1000000) AS BIGINT) * i.quantity) AS DOUBLE) / 1000000.0) AS revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
WHERE o.order_date >= TIMESTAMP '$report_date 00:00:00'
  AND o.order_date < TIMESTAMP '$report_date 00:00:00' + INTERVAL 1 DAY
GROUP BY i.product_id, p.name, p.sku
