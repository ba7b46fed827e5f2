-- Per week, store and campaign: distinct delivered promo orders and rounded amounts.
WITH cur AS (
  SELECT * FROM order_facts
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1
)
SELECT CAST(date_trunc('week', r.order_date) AS DATE) AS week_start, r.store_id, r.campaign_name, r.campaign_type,
  r.objective, coalesce(r.objective, r.campaign_type) AS shown_type, count(DISTINCT r.order_id) AS promo_orders,
  round(sum(r.discount), 0) AS discount, round(sum(r.platform_spend), 0) AS platform_spend,
  round(sum(r.store_spend), 0) AS store_spend
FROM redemptions r JOIN cur c ON c.order_id = r.order_id AND c.state = 'delivered'
WHERE r.order_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-08'
GROUP BY 1, 2, 3, 4, 5
