-- Date part of each order timestamp.
SELECT id, order_date, CAST(order_date AS DATE) AS sale_date FROM shop_orders
