-- One day's order lines with line totals.
SELECT i.order_id, o.order_date, o.customer_name, i.product_id, p.name AS product_name, p.sku,
       i.quantity, i.unit_price, i.quantity * i.unit_price AS line_total
FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
WHERE o.order_date >= TIMESTAMP '$report_date 00:00:00'
  AND o.order_date < TIMESTAMP '$report_date 00:00:00' + INTERVAL 1 DAY
