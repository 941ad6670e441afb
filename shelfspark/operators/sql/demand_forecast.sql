-- Both models per product and future day, with the larger as the recommendation.
WITH daily AS (
  SELECT i.product_id, CAST(o.order_date AS DATE) AS sale_date, CAST(SUM(i.quantity) AS BIGINT) AS units_sold
  FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
  WHERE o.order_date >= TIMESTAMP '$cutoff'
  GROUP BY ALL),
bounds AS (SELECT MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM daily),
cal AS (SELECT CAST(t.d AS DATE) AS sale_date FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) t(d)
        WHERE bounds.lo IS NOT NULL),
prods AS (SELECT DISTINCT d.product_id, p.name AS product_name, p.sku FROM daily d JOIN products p ON d.product_id = p.id),
dense AS (
  SELECT c.sale_date, COALESCE(d.units_sold, 0) AS units_sold, pr.product_id, pr.product_name, pr.sku
  FROM prods pr CROSS JOIN cal c LEFT JOIN daily d ON d.product_id = pr.product_id AND d.sale_date = c.sale_date),
x AS (SELECT d.*, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY sale_date) - 1 AS x,
             COUNT(*) OVER (PARTITION BY product_id) AS n FROM dense d),
m AS (
  SELECT product_id, ANY_VALUE(product_name) AS product_name, ANY_VALUE(sku) AS sku, ANY_VALUE(n) AS n,
         CAST(SUM(units_sold) AS HUGEINT) AS sy, CAST(SUM(units_sold * x) AS HUGEINT) AS sxy,
         AVG(units_sold) FILTER (WHERE x >= n - $window) AS sma
  FROM x GROUP BY product_id),
steps AS (SELECT CAST(s AS INTEGER) AS step FROM generate_series(1, $horizon) t(s)),
f AS (
  SELECT m.*, steps.step,
         CASE WHEN n = 1 THEN CAST(printf('%.2f', CAST(sy AS DOUBLE)) AS DOUBLE)
              ELSE GREATEST(0.0, CAST(printf('%.2f',
                     CAST(sy * (n * n - 1) + 3 * (2 * sxy - (n - 1) * sy) * (n - 1 + 2 * steps.step) AS DOUBLE)
                     / CAST(n * (n * n - 1) AS DOUBLE)) AS DOUBLE)) END AS lr
  FROM m CROSS JOIN steps)
SELECT product_id, product_name, sku, CAST(DATE '$as_of_date' + step AS DATE) AS forecast_date,
       CAST(printf('%.2f', sma) AS DOUBLE) AS sma_forecast_units, CAST(lr AS DOUBLE) AS lr_forecast_units,
       GREATEST(sma, lr) AS recommended_reorder
FROM f
