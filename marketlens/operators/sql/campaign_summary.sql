-- Per partner, reporting month and campaign: redemptions, spend, stores and payer, ranked.
WITH cw AS (
  SELECT campaign_id, store_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(*) AS redemptions,
    round(sum(discount), 0) AS discount, round(sum(platform_spend), 0) AS platform_spend, round(sum(store_spend), 0) AS store_spend
  FROM redemptions WHERE order_date BETWEEN DATE '2025-02-12' AND DATE '2026-02-11' GROUP BY 1, 2, 3
), cwm AS (
  SELECT cw.*, s.partner_id, CAST(date_trunc('month', make_date(isoyear(week_start), 1, 1)
    + to_days(CAST(7 * (week(week_start) - 1) AS INTEGER))) AS DATE) AS month_start
  FROM cw JOIN stores s USING (store_id)
), g AS (
  SELECT partner_id, month_start, campaign_id, sum(redemptions) AS redemptions, count(DISTINCT store_id) AS stores,
    sum(discount) AS discount, sum(platform_spend) AS platform_spend, sum(store_spend) AS store_spend
  FROM cwm GROUP BY 1, 2, 3
)
SELECT partner_id, month_start, campaign_id,
  row_number() OVER (PARTITION BY partner_id, month_start ORDER BY redemptions DESC, campaign_id) AS rank,
  redemptions, stores, discount, platform_spend, store_spend,
  CASE WHEN platform_spend > 0 AND store_spend > 0 THEN 'shared' WHEN store_spend > 0 THEN 'store'
       WHEN platform_spend > 0 THEN 'platform' ELSE 'none' END AS payer
FROM g
