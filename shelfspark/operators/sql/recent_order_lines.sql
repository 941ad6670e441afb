-- Lookback lines with prices, totals and sale dates.
SELECT i.order_id, o.order_date, i.product_id, p.name AS product_name, p.sku, i.quantity, i.unit_price,
       i.quantity * i.unit_price AS line_total, CAST(o.order_date AS DATE) AS sale_date
FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
WHERE o.order_date >= TIMESTAMP '$cutoff'
