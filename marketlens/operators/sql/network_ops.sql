-- Per partner: mean latest availability and acceptance (NULL as 0), mean positive rating, verdicts.
WITH d AS (
  SELECT store_id, snapshot_date, round(availability_7d * 100, 1) AS availability, round(acceptance_7d * 100, 1) AS acceptance,
    round(photo_coverage * 100, 1) AS photo_coverage, round(coalesce(rating_7d, rating_14d, rating_30d), 2) AS rating
  FROM store_days WHERE snapshot_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-11'
), latest AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY snapshot_date DESC) = 1), g AS (
  SELECT s.partner_id, count(*) AS stores,
    round(CAST(sum(coalesce(availability, 0)) AS DECIMAL(38, 10)) / count(*), 1) AS availability,
    round(CAST(sum(coalesce(acceptance, 0)) AS DECIMAL(38, 10)) / count(*), 1) AS acceptance,
    round(CAST(sum(rating) FILTER (WHERE rating > 0) AS DECIMAL(38, 10)) / count(*) FILTER (WHERE rating > 0), 2) AS rating
  FROM latest JOIN stores s USING (store_id) GROUP BY 1
)
SELECT *, availability >= 90 AS availability_good, acceptance >= 90 AS acceptance_good,
  CASE WHEN rating IS NULL THEN NULL WHEN rating >= 4.5 THEN 'good' WHEN rating >= 4.0 THEN 'neutral' ELSE 'bad' END AS rating_verdict
FROM g
