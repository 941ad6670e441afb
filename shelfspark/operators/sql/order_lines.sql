-- Order lines joined to their order and product (inner joins).
SELECT i.id AS line_id, i.order_id, o.order_date, o.customer_name, o.status, i.product_id,
       p.name AS product_name, p.sku, i.quantity, i.unit_price
FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
