-- Daily operations rates as percentages and the first available rating.
SELECT store_id, snapshot_date,
  round(availability_7d * 100, 1) AS availability, round(acceptance_7d * 100, 1) AS acceptance,
  round(photo_coverage * 100, 1) AS photo_coverage, round(coalesce(rating_7d, rating_14d, rating_30d), 2) AS rating
FROM store_days WHERE snapshot_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-11'
