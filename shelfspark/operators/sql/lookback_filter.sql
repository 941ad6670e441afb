-- Orders at or after the lookback cutoff, no upper bound.
SELECT id, order_date FROM shop_orders WHERE order_date >= TIMESTAMP '$cutoff'
