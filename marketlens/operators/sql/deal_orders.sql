-- Recent RO redemptions at cohort stores for campaigns with an active double-deal cohort enrollment.
WITH m AS (
  SELECT DISTINCT store_id FROM (SELECT store_id, unnest(traits) AS t FROM stores)
  WHERE t.trait_id IN (301, 302, 303) AND t.created_date >= DATE '2026-01-01' AND t.is_deleted = false
), e AS (SELECT campaign_id, unnest(enrollments) AS e FROM promo_campaigns),
deal AS (
  SELECT DISTINCT campaign_id FROM e WHERE e.offer_type = 'double_deal' AND e.state = 'active'
    AND e.enrolled_date >= DATE '2026-01-01' AND e.store_id IN (SELECT store_id FROM m)
)
SELECT redemption_id, order_id, store_id, order_date, campaign_id, objective, discount, platform_spend, store_spend
FROM redemptions WHERE campaign_id IN (SELECT campaign_id FROM deal) AND store_id IN (SELECT store_id FROM m)
  AND country = 'RO' AND order_date BETWEEN DATE '2026-01-14' AND DATE '2026-02-11'
