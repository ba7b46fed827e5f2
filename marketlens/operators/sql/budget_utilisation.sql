-- Per month and store: store spend against a 2500 budget, plus an uncapped partner total row.
WITH cw AS (
  SELECT campaign_id, store_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(*) AS redemptions,
    round(sum(discount), 0) AS discount, round(sum(platform_spend), 0) AS platform_spend, round(sum(store_spend), 0) AS store_spend
  FROM redemptions WHERE order_date BETWEEN DATE '2025-02-12' AND DATE '2026-02-11' GROUP BY 1, 2, 3
), cwm AS (
  SELECT cw.*, s.partner_id, CAST(date_trunc('month', make_date(isoyear(week_start), 1, 1)
    + to_days(CAST(7 * (week(week_start) - 1) AS INTEGER))) AS DATE) AS month_start
  FROM cw JOIN stores s USING (store_id)
), months AS (SELECT DISTINCT partner_id, month_start FROM cwm),
spent AS (SELECT store_id, month_start, sum(store_spend) AS spent FROM cwm GROUP BY 1, 2),
rows AS (
  SELECT s.partner_id, m.month_start, s.store_id, 2500 AS budget, coalesce(sp.spent, 0) AS spent
  FROM stores s JOIN months m USING (partner_id) LEFT JOIN spent sp ON sp.store_id = s.store_id AND sp.month_start = m.month_start
), store_rows AS (
  SELECT partner_id, month_start, store_id, budget, spent, budget - spent AS remaining,
    least(100, round(CAST(spent * 100 AS DECIMAL(38, 10)) / budget, 1)) AS pct_used FROM rows
), totals AS (
  SELECT partner_id, month_start, NULL::BIGINT AS store_id, sum(budget) AS budget, sum(spent) AS spent,
    sum(budget - spent) AS remaining, round(CAST(sum(spent) * 100 AS DECIMAL(38, 10)) / sum(budget), 1) AS pct_used
  FROM rows GROUP BY 1, 2
)
SELECT *, pct_used >= 75 AS warning, pct_used >= 100 AS exhausted FROM (SELECT * FROM store_rows UNION ALL SELECT * FROM totals)
