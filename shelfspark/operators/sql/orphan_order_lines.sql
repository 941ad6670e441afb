-- Order lines whose order or product is absent.
SELECT i.id, i.order_id, i.product_id,
       CASE WHEN o.id IS NULL AND p.id IS NULL THEN 'both' WHEN o.id IS NULL THEN 'order' ELSE 'product' END AS missing
FROM order_items i
LEFT JOIN (SELECT DISTINCT id FROM shop_orders) o ON i.order_id = o.id
LEFT JOIN (SELECT DISTINCT id FROM products) p ON i.product_id = p.id
WHERE o.id IS NULL OR p.id IS NULL
