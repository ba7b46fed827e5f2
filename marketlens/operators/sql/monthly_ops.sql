-- Monthly means (NULL as 0, half-even) of weekly availability, acceptance and photo coverage over 364 days.
WITH d AS (
  SELECT s.store_id, st.partner_id, s.snapshot_date,
    round(availability_7d * 100, 1) AS availability, round(acceptance_7d * 100, 1) AS acceptance,
    round(photo_coverage * 100, 1) AS photo_coverage, isodow(s.snapshot_date) = 1 AS is_monday
  FROM store_days s LEFT JOIN stores st USING (store_id)
  WHERE s.snapshot_date BETWEEN DATE '2025-02-12' AND DATE '2026-02-11'
), p AS (SELECT partner_id, bool_or(is_monday) AS has_monday FROM d GROUP BY partner_id),
weekly AS (
  SELECT store_id, snapshot_date AS week_start, availability, acceptance, photo_coverage
  FROM d JOIN p ON d.partner_id IS NOT DISTINCT FROM p.partner_id WHERE p.has_monday AND is_monday
  UNION ALL
  SELECT store_id, CAST(date_trunc('week', snapshot_date) AS DATE), availability, acceptance, photo_coverage FROM (
    SELECT d.* FROM d JOIN p ON d.partner_id IS NOT DISTINCT FROM p.partner_id WHERE NOT p.has_monday
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY snapshot_date DESC) = 1
  )
)
SELECT store_id, CAST(date_trunc('month', make_date(isoyear(week_start), 1, 1)
    + to_days(CAST(7 * (week(week_start) - 1) AS INTEGER))) AS DATE) AS month_start,
  round_even(CAST(sum(coalesce(availability, 0)) AS DECIMAL(38, 10)) / count(*), 1) AS availability,
  round_even(CAST(sum(coalesce(acceptance, 0)) AS DECIMAL(38, 10)) / count(*), 1) AS acceptance,
  round_even(CAST(sum(coalesce(photo_coverage, 0)) AS DECIMAL(38, 10)) / count(*), 1) AS photo_coverage
FROM weekly GROUP BY 1, 2
