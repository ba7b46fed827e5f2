-- Monday snapshots per store, or each store's latest row for partners with no Monday row at all.
WITH d AS (
  SELECT s.store_id, st.partner_id, s.snapshot_date,
    round(availability_7d * 100, 1) AS availability, round(acceptance_7d * 100, 1) AS acceptance,
    round(photo_coverage * 100, 1) AS photo_coverage, round(coalesce(rating_7d, rating_14d, rating_30d), 2) AS rating,
    isodow(s.snapshot_date) = 1 AS is_monday
  FROM store_days s LEFT JOIN stores st USING (store_id)
  WHERE s.snapshot_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-11'
), p AS (SELECT partner_id, bool_or(is_monday) AS has_monday FROM d GROUP BY partner_id)
SELECT store_id, d.partner_id, snapshot_date AS week_start, snapshot_date, availability, acceptance, photo_coverage, rating
FROM d JOIN p ON d.partner_id IS NOT DISTINCT FROM p.partner_id WHERE p.has_monday AND is_monday
UNION ALL
SELECT store_id, partner_id, CAST(date_trunc('week', snapshot_date) AS DATE), snapshot_date, availability, acceptance,
  photo_coverage, rating
FROM (
  SELECT d.* FROM d JOIN p ON d.partner_id IS NOT DISTINCT FROM p.partner_id WHERE NOT p.has_monday
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY snapshot_date DESC) = 1
)
