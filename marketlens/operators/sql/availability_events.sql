-- Status changes in the week of 2026-02-02, newest first per store, with the store's count.
SELECT log_id, store_id, created_ts, status, status = 'active' AS online, change_reason, offline_reason,
  row_number() OVER (PARTITION BY store_id ORDER BY created_ts DESC, log_id DESC) AS rank,
  count(*) OVER (PARTITION BY store_id) AS changes_in_week
FROM availability_log WHERE CAST(created_ts AS DATE) BETWEEN DATE '2026-02-02' AND DATE '2026-02-08'
