-- Feed records normalised to id, name, sku and stock.
WITH r AS (
  SELECT response_id, fetched_at, status_code, body,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM feed_responses),
l AS (
  SELECT *, CASE WHEN status_code <> 200 THEN NULL
                 WHEN json_type(j) = 'ARRAY' THEN j
                 WHEN json_type(j) = 'OBJECT' AND json_type(j, '$$.data') = 'ARRAY' THEN json_extract(j, '$$.data')
            END AS arr
  FROM r),
e AS (
  SELECT response_id, fetched_at, CAST(t.i AS INTEGER) AS position, json_extract(arr, '$$[' || t.i || ']') AS element
  FROM l, range(CAST(json_array_length(arr) AS BIGINT)) t(i)
  WHERE arr IS NOT NULL),
n0 AS (
  SELECT e.*, CASE WHEN json_type(element, '$$.stockQuantity') IS NOT NULL THEN json_extract(element, '$$.stockQuantity')
                   ELSE json_extract(element, '$$.stock_quantity') END AS sv
  FROM e WHERE json_type(element) = 'OBJECT'),
n1 AS (
  SELECT n0.*, json_type(sv) AS st, json_type(element, '$$.id') AS it FROM n0),
fp AS (
  SELECT response_id, fetched_at, position,
         CASE WHEN it IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(element, '$$.id') AS BIGINT)
              WHEN it = 'DOUBLE' AND CAST(json_extract(element, '$$.id') AS DOUBLE) = floor(CAST(json_extract(element, '$$.id') AS DOUBLE))
                THEN CAST(CAST(json_extract(element, '$$.id') AS DOUBLE) AS BIGINT) END AS id,
         CASE WHEN json_type(element, '$$.name') IS NULL THEN 'Unknown' WHEN json_type(element, '$$.name') = 'NULL' THEN NULL
              ELSE json_extract_string(element, '$$.name') END AS name,
         CASE WHEN json_type(element, '$$.sku') IS NULL THEN 'N/A' WHEN json_type(element, '$$.sku') = 'NULL' THEN NULL
              ELSE json_extract_string(element, '$$.sku') END AS sku,
         CASE WHEN st IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(sv AS DOUBLE) = floor(CAST(sv AS DOUBLE))
                   AND CAST(sv AS DOUBLE) BETWEEN -2147483648 AND 2147483647
              THEN CAST(CAST(sv AS DOUBLE) AS INTEGER) END AS stock_quantity,
         sv, st
  FROM n1),
feed_products AS (
  SELECT response_id, fetched_at, position, id, name, sku, stock_quantity,
         CASE WHEN stock_quantity IS NOT NULL THEN NULL WHEN sv IS NULL OR st = 'NULL' THEN 'missing' ELSE 'invalid' END
           AS stock_issue
  FROM fp)
SELECT * FROM feed_products
