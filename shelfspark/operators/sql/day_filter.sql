-- Orders of one calendar day.
SELECT id, order_date FROM shop_orders
WHERE order_date >= TIMESTAMP '$report_date 00:00:00'
  AND order_date < TIMESTAMP '$report_date 00:00:00' + INTERVAL 1 DAY
