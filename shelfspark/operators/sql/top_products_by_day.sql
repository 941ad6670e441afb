-- The k best sellers of every day of a range.
WITH s AS (
  SELECT CAST(o.order_date AS DATE) AS report_date, i.product_id, p.name AS product_name, p.sku,
         CAST(SUM(i.quantity) AS BIGINT) AS units_sold, (CAST(SUM(CAST(round(i.unit_price * 1000000) AS BIGINT) * i.quantity) AS DOUBLE) / 1000000.0) AS revenue
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
  WHERE CAST(o.order_date AS DATE) BETWEEN DATE '$range_first' AND DATE '$range_last'
  GROUP BY ALL)
SELECT report_date, CAST(ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, sku, units_sold, round_even(revenue * 100, 0) / 100 AS revenue
FROM s QUALIFY rank <= $k
