-- Per campaign, store and week over 364 days: redemptions, rounded amounts, terms and label.
WITH g AS (
  SELECT campaign_id, store_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
    min(substr(campaign_name, 1, 120)) AS campaign_name, min(target) AS target, min(discount_level) AS discount_level,
    min(objective) AS objective, min(start_ts) AS start_ts, min(end_ts) AS end_ts, count(*) AS redemptions,
    round(sum(discount), 0) AS discount, round(sum(platform_spend), 0) AS platform_spend, round(sum(store_spend), 0) AS store_spend
  FROM redemptions WHERE order_date BETWEEN DATE '2025-02-12' AND DATE '2026-02-11' GROUP BY 1, 2, 3
)
SELECT campaign_id, store_id, week_start, campaign_name,
  (CASE WHEN target = 'delivery_price' THEN 'free delivery'
        ELSE CAST(CAST(round(discount_level * 100, 0) AS BIGINT) AS VARCHAR) || '% off items' END)
  || CASE WHEN objective IS NOT NULL THEN ' · ' || objective ELSE '' END AS label,
  start_ts, end_ts, redemptions, discount, platform_spend, store_spend
FROM g
