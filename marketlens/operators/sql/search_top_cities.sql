-- Per brand, the ten cities with most matching searches as a percent of the leading city.
WITH b AS (SELECT DISTINCT trim(lower(brand)) AS brand FROM stores WHERE brand IS NOT NULL AND trim(lower(brand)) <> ''),
s AS (SELECT * FROM search_log WHERE search_ts < TIMESTAMP '2026-02-12 00:00:00' QUALIFY row_number() OVER (PARTITION BY search_id) = 1),
m AS (SELECT b.brand, trim(s.city_name) AS city FROM s JOIN b ON contains(lower(s.query), b.brand)
      WHERE s.city_name IS NOT NULL AND trim(s.city_name) <> ''),
g AS (SELECT brand, city, count(*) AS searches FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY searches DESC, city COLLATE "binary") AS rank,
        max(searches) OVER (PARTITION BY brand) AS lead FROM g)
SELECT brand, rank, city, searches, round(CAST(searches * 100 AS DECIMAL(38, 10)) / lead, 1) AS pct_of_leader
FROM r WHERE rank <= 10
