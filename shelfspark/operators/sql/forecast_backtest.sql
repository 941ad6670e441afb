-- Forecast replayed at every origin of the range and scored against actual units.
WITH daily AS (
  SELECT i.product_id, CAST(o.order_date AS DATE) AS sale_date, CAST(SUM(i.quantity) AS BIGINT) AS y
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id GROUP BY ALL),
origins AS (SELECT CAST(d AS DATE) AS origin_date
            FROM generate_series(DATE '$backtest_first', DATE '$backtest_last', INTERVAL 1 DAY) t(d)),
hist AS (SELECT og.origin_date, d.product_id, d.sale_date, d.y FROM origins og
         JOIN daily d ON d.sale_date >= og.origin_date - INTERVAL $lookback DAY AND d.sale_date < og.origin_date),
b AS (SELECT origin_date, MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM hist GROUP BY 1),
m AS (SELECT h.origin_date, h.product_id, CAST(datediff('day', b.lo, b.hi) + 1 AS HUGEINT) AS n,
             CAST(SUM(h.y) AS HUGEINT) AS sy, CAST(SUM(h.y * datediff('day', b.lo, h.sale_date)) AS HUGEINT) AS sxy,
             SUM(CASE WHEN datediff('day', b.lo, h.sale_date) >= datediff('day', b.lo, b.hi) + 1 - $window THEN h.y ELSE 0 END) AS tail
      FROM hist h JOIN b USING (origin_date) GROUP BY h.origin_date, h.product_id, b.lo, b.hi),
steps AS (SELECT CAST(s AS INTEGER) AS step FROM generate_series(1, $horizon) t(s)),
f AS (SELECT m.origin_date, m.product_id, steps.step,
             CAST(printf('%.2f', CAST(tail AS DOUBLE) / CAST(LEAST(n, $window) AS DOUBLE)) AS DOUBLE) AS sma_r,
             CASE WHEN n = 1 THEN CAST(printf('%.2f', CAST(sy AS DOUBLE)) AS DOUBLE)
                  ELSE GREATEST(0.0, CAST(printf('%.2f',
                     CAST(sy * (n * n - 1) + 3 * (2 * sxy - (n - 1) * sy) * (n - 1 + 2 * steps.step) AS DOUBLE)
                     / CAST(n * (n * n - 1) AS DOUBLE)) AS DOUBLE)) END AS lr
      FROM m CROSS JOIN steps),
a AS (SELECT f.*, COALESCE(d.y, 0) AS actual FROM f
      LEFT JOIN daily d ON d.product_id = f.product_id AND d.sale_date = f.origin_date + f.step)
SELECT origin_date, product_id, AVG(ABS(sma_r - actual)) AS sma_mae, AVG(ABS(lr - actual)) AS lr_mae,
       CAST(SUM(actual) AS BIGINT) AS actual_units
FROM a GROUP BY origin_date, product_id
