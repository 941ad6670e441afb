-- Every order line with quantity times unit price.
SELECT id, order_id, product_id, quantity, unit_price, quantity * unit_price AS line_total FROM order_items
