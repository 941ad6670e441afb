-- Pairs of products that share an order, with their lift.
WITH b AS (
  SELECT DISTINCT i.order_id, i.product_id
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
  WHERE i.quantity > 0),
c AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY ALL),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, ca.orders AS orders_a, cb.orders AS orders_b,
       CAST(orders_together * (SELECT COUNT(DISTINCT order_id) FROM b) AS DOUBLE) / (ca.orders * cb.orders) AS lift
FROM t JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b
