-- Store by weekday availability grid for the week of 2026-02-02 with the mean of days present.
WITH d AS (
  SELECT store_id, snapshot_date, round(availability * 100, 1) AS pct FROM store_days
  WHERE snapshot_date BETWEEN DATE '2026-02-02' AND DATE '2026-02-08'
), g AS (
  SELECT store_id,
    max(pct) FILTER (WHERE snapshot_date = DATE '2026-02-02') AS mon, max(pct) FILTER (WHERE snapshot_date = DATE '2026-02-03') AS tue,
    max(pct) FILTER (WHERE snapshot_date = DATE '2026-02-04') AS wed, max(pct) FILTER (WHERE snapshot_date = DATE '2026-02-05') AS thu,
    max(pct) FILTER (WHERE snapshot_date = DATE '2026-02-06') AS fri, max(pct) FILTER (WHERE snapshot_date = DATE '2026-02-07') AS sat,
    max(pct) FILTER (WHERE snapshot_date = DATE '2026-02-08') AS sun,
    round(CAST(sum(pct) AS DECIMAL(38, 10)) / count(pct), 1) AS mean_pct
  FROM d GROUP BY store_id
)
SELECT s.store_id, mon, tue, wed, thu, fri, sat, sun, mean_pct,
  CASE WHEN mean_pct IS NULL THEN NULL WHEN mean_pct >= 90 THEN 'high' WHEN mean_pct >= 70 THEN 'medium' ELSE 'low' END AS band
FROM stores s LEFT JOIN g USING (store_id) WHERE s.status IN ('active', 'hidden')
