-- Orders with no order lines.
SELECT id, order_date, status, total_amount FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.id)
