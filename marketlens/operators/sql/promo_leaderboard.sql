-- Per partner, campaigns ranked by promo orders with share of all delivered orders and main type.
WITH cur AS (
  SELECT * FROM order_facts
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1
), pw AS (
  SELECT CAST(date_trunc('week', r.order_date) AS DATE) AS week_start, r.store_id, r.campaign_name, r.campaign_type,
    r.objective, coalesce(r.objective, r.campaign_type) AS shown_type, count(DISTINCT r.order_id) AS promo_orders,
    round(sum(r.discount), 0) AS discount, round(sum(r.platform_spend), 0) AS platform_spend,
    round(sum(r.store_spend), 0) AS store_spend
  FROM redemptions r JOIN cur c ON c.order_id = r.order_id AND c.state = 'delivered'
  WHERE r.order_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-08'
  GROUP BY 1, 2, 3, 4, 5
), dl AS (
  SELECT c.order_id, s.partner_id, CAST(date_trunc('week', c.order_date) AS DATE) AS week_start
  FROM cur c JOIN stores s USING (store_id)
  WHERE c.state = 'delivered' AND c.order_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-08'
), g AS (
  SELECT s.partner_id, campaign_name, sum(promo_orders) AS promo_orders,
    arg_min(shown_type, (-promo_orders, shown_type)) AS main_type,
    sum(discount) AS discount, sum(platform_spend) AS platform_spend, sum(store_spend) AS store_spend
  FROM pw JOIN stores s USING (store_id) GROUP BY 1, 2
), t AS (SELECT partner_id, count(*) AS n FROM dl GROUP BY 1)
SELECT g.partner_id, campaign_name,
  row_number() OVER (PARTITION BY g.partner_id ORDER BY promo_orders DESC, campaign_name COLLATE "binary") AS rank,
  promo_orders, round(CAST(promo_orders * 100 AS DECIMAL(38, 10)) / t.n, 1) AS share, main_type,
  discount, platform_spend, store_spend
FROM g LEFT JOIN t USING (partner_id)
