-- Advertiser roll-ups by city and zone, by city, and overall.
WITH cities AS (SELECT DISTINCT city_id FROM stores WHERE country = 'RO'),
signups AS (SELECT s.* FROM (SELECT campaign_id, unnest(signups) AS s FROM ad_campaigns) WHERE s.city_id IN (SELECT city_id FROM cities)),
adv AS (SELECT store_id, city_name, coalesce(zone, 'Undefined') AS zone, manager FROM stores
        WHERE country = 'RO' AND store_id IN (SELECT store_id FROM signups)),
catalog AS (
  SELECT c.campaign_id, c.store_id FROM (SELECT *, unnest(CASE WHEN len(placements) = 0 THEN [NULL] ELSE placements END) AS p FROM ad_campaigns) c
  WHERE c.store_id IN (SELECT store_id FROM stores WHERE country = 'RO')
), last_su AS (
  SELECT campaign_id, arg_max(s, (s.store_id, coalesce(s.start_ts, TIMESTAMP '0001-01-01'), s.start_ts IS NOT NULL, s.signup_id)) AS last
  FROM (SELECT campaign_id, unnest(signups) AS s FROM ad_campaigns) GROUP BY campaign_id
), status AS (
  SELECT a.campaign_id, CASE WHEN l.last.state = 'disabled' THEN 'disabled' WHEN l.last.state = 'cost_aborted' THEN 'aborted'
       WHEN l.last.state = 'active' THEN CASE WHEN coalesce(a.end_ts < TIMESTAMP '2026-02-11 00:00:00', false) THEN 'finished' ELSE 'active' END
       WHEN a.state = 'aborted' THEN 'aborted' WHEN coalesce(a.end_ts < TIMESTAMP '2026-02-11 00:00:00', false) THEN 'finished'
       WHEN a.state = 'approved' THEN 'active' ELSE a.state END AS status
  FROM ad_campaigns a LEFT JOIN last_su l USING (campaign_id)
), s AS (
  SELECT a.*,
    (SELECT count(*) FROM catalog k JOIN status st USING (campaign_id) WHERE k.store_id = a.store_id AND st.status = 'active') AS al,
    CAST(coalesce((SELECT sum(coalesce(charge, 0)) FROM ad_charges ch WHERE ch.store_id = a.store_id AND ch.country = 'RO'), 0) AS DECIMAL(38, 2)) AS spend
  FROM adv a
)
SELECT 'city_zone' AS level, city_name, zone, count(*) AS stores, count(*) FILTER (WHERE al > 0) AS active_stores,
  sum(al) AS active_listings, sum(spend) AS spend, NULL::BIGINT AS cities, NULL::BIGINT AS zones, NULL::BIGINT AS managers
FROM s GROUP BY city_name, zone
UNION ALL
SELECT 'city', city_name, NULL, count(*), count(*) FILTER (WHERE al > 0), sum(al), sum(spend), NULL, NULL, NULL FROM s GROUP BY city_name
UNION ALL
SELECT 'overall', NULL, NULL, count(*), count(*) FILTER (WHERE al > 0), sum(al), sum(spend), count(DISTINCT city_name),
  count(DISTINCT zone), count(DISTINCT manager) FROM s HAVING count(*) > 0
