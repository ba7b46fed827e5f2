-- Searches and distinct searchers per brand and quarter from 2024-Q1 to 2026-Q1, zero-filled.
WITH b AS (SELECT DISTINCT trim(lower(brand)) AS brand FROM stores WHERE brand IS NOT NULL AND trim(lower(brand)) <> ''),
s AS (SELECT * FROM search_log WHERE search_ts < TIMESTAMP '2026-02-12 00:00:00' QUALIFY row_number() OVER (PARTITION BY search_id) = 1),
m AS (SELECT b.brand, s.search_id, s.user_id, CAST(date_trunc('quarter', s.search_ts) AS DATE) AS q FROM s JOIN b ON contains(lower(s.query), b.brand)),
g AS (SELECT brand, q, count(DISTINCT search_id) AS searches, count(DISTINCT user_id) AS searchers FROM m GROUP BY 1, 2),
qs AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 3 MONTH)) AS DATE) AS q)
SELECT b.brand, qs.q AS quarter_start, coalesce(g.searches, 0) AS searches, coalesce(g.searchers, 0) AS searchers,
  qs.q = DATE '2026-01-01' AS partial
FROM b CROSS JOIN qs LEFT JOIN g ON g.brand = b.brand AND g.q = qs.q
