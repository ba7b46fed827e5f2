-- Per brand: total searches, the peak quarter (earlier on ties) and the top city.
WITH b AS (SELECT DISTINCT trim(lower(brand)) AS brand FROM stores WHERE brand IS NOT NULL AND trim(lower(brand)) <> ''),
s AS (SELECT * FROM search_log WHERE search_ts < TIMESTAMP '2026-02-12 00:00:00' QUALIFY row_number() OVER (PARTITION BY search_id) = 1),
m AS (SELECT b.brand, s.search_id, trim(s.city_name) AS city, CAST(date_trunc('quarter', s.search_ts) AS DATE) AS q
      FROM s JOIN b ON contains(lower(s.query), b.brand)),
g AS (SELECT brand, q, count(DISTINCT search_id) AS n FROM m GROUP BY 1, 2),
qs AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 3 MONTH)) AS DATE) AS q),
grid AS (SELECT b.brand, qs.q, coalesce(g.n, 0) AS n FROM b CROSS JOIN qs LEFT JOIN g ON g.brand = b.brand AND g.q = qs.q),
cities AS (
  SELECT brand, city, count(*) AS c FROM m WHERE city IS NOT NULL AND city <> '' GROUP BY 1, 2
), top AS (SELECT brand, arg_min(city, (-c, city COLLATE "binary")) AS top_city FROM cities GROUP BY 1)
SELECT grid.brand, sum(n) AS total, arg_min(q, (-n, q)) AS peak_quarter, max(n) AS peak_searches, any_value(top.top_city) AS top_city
FROM grid LEFT JOIN top USING (brand) GROUP BY grid.brand
