-- Units and revenue per product and sale day over the whole history.
SELECT CAST(o.order_date AS DATE) AS sale_date, i.product_id, CAST(SUM(i.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(CAST(round(i.unit_price * 1000000) AS BIGINT) * i.quantity) AS DOUBLE) / 1000000.0 AS revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
GROUP BY 1, 2
