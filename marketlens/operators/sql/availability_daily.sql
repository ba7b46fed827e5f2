-- Daily availability percentage, minutes and hours online, and band.
SELECT store_id, snapshot_date, round(availability * 100, 1) AS pct,
  CAST(round(active_seconds / 60.0) AS BIGINT) AS active_min,
  CAST(round(working_seconds / 60.0) AS BIGINT) AS working_min,
  CAST(round(inactive_seconds / 60.0) AS BIGINT) AS inactive_min,
  round(CAST(round(active_seconds / 60.0) AS DECIMAL(20, 0)) / 60, 1) AS active_hours,
  round(CAST(round(working_seconds / 60.0) AS DECIMAL(20, 0)) / 60, 1) AS working_hours,
  CASE WHEN availability IS NULL THEN NULL WHEN round(availability * 100, 1) >= 90 THEN 'high'
       WHEN round(availability * 100, 1) >= 70 THEN 'medium' ELSE 'low' END AS band
FROM store_days WHERE snapshot_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-11'
