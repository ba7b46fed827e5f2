-- Distinct offers of active cohort enrollments with the terms of campaigns created since 2026-01-07.
WITH m AS (
  SELECT DISTINCT store_id FROM (SELECT store_id, unnest(traits) AS t FROM stores)
  WHERE t.trait_id IN (301, 302, 303) AND t.created_date >= DATE '2026-01-01' AND t.is_deleted = false
), e AS (SELECT campaign_id, unnest(enrollments) AS e FROM promo_campaigns),
a AS (
  SELECT DISTINCT e.offer_id, e.offer_type, e.offer_mode, e.objective, campaign_id, e.bundle_id, e.offer_start_ts, e.offer_end_ts
  FROM e WHERE e.state = 'active' AND e.enrolled_date BETWEEN DATE '2026-01-14' AND DATE '2026-02-11'
    AND e.store_id IN (SELECT store_id FROM m)
), c AS (SELECT * FROM promo_campaigns WHERE created_date >= DATE '2026-01-07')
SELECT a.*, c.name, c.bonus_type, c.bonus_pct, c.bonus_max, c.cost_share_pct, c.city_id, c.start_ts, c.end_ts
FROM a LEFT JOIN c USING (campaign_id)
