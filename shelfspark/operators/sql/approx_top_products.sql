-- Products holding at least 1% of all units (positive quantities), exact.
WITH l AS (SELECT i.product_id, i.quantity FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id WHERE i.quantity > 0),
t AS (SELECT SUM(quantity) AS u FROM l)
SELECT product_id, CAST(SUM(quantity) AS DOUBLE) AS units_estimate FROM l, t
GROUP BY product_id, t.u HAVING SUM(quantity) >= 0.01 * t.u
