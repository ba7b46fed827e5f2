-- Sign-ups in state active per store, repeats included.
WITH cities AS (SELECT DISTINCT city_id FROM stores WHERE country = 'RO'),
signups AS (
  SELECT s.signup_id, campaign_id, s.store_id, s.city_id, s.start_ts, s.end_ts, s.state, s.signup_type
  FROM (SELECT campaign_id, unnest(signups) AS s FROM ad_campaigns) WHERE s.city_id IN (SELECT city_id FROM cities)
), adv AS (
  SELECT store_id, store_name, city_name, coalesce(zone, 'Undefined') AS zone, manager, brand, group_name
  FROM stores WHERE country = 'RO' AND store_id IN (SELECT store_id FROM signups)
), prices AS (
  SELECT campaign_id,
    CASE WHEN regexp_full_match(pt, '\s*(\d+(\.\d+)?)\s*(\p{L}\S*)') THEN CAST(regexp_extract(pt, '^\s*(\d+(\.\d+)?)', 1) AS DECIMAL(18, 4)) END AS price
  FROM (SELECT campaign_id, CASE WHEN json_valid(pricing) AND json_type(pricing, '$.price') = 'VARCHAR' THEN json_extract_string(pricing, '$.price') END AS pt FROM ad_campaigns)
), catalog AS (
  SELECT c.campaign_id, c.store_id,
    CASE WHEN p.content_type IS NULL THEN 'unknown' WHEN p.content_type = 'category' THEN 'home_screen'
         WHEN p.content_type = 'search_result' THEN 'search' ELSE p.content_type END AS placement,
    p.city_id AS placement_city_id, c.state, c.start_ts, c.end_ts, pr.price
  FROM (SELECT *, unnest(CASE WHEN len(placements) = 0 THEN [NULL] ELSE placements END) AS p FROM ad_campaigns) c
  JOIN prices pr USING (campaign_id)
  WHERE c.store_id IN (SELECT store_id FROM stores WHERE country = 'RO')
), per_campaign AS (
  SELECT campaign_id, arg_max([placement], (placement, coalesce(placement_city_id, -9223372036854775807), placement_city_id IS NOT NULL))[1] AS placement,
    arg_max([price], (placement, coalesce(placement_city_id, -9223372036854775807), placement_city_id IS NOT NULL))[1] AS price
  FROM catalog GROUP BY 1
), billing AS (
  SELECT ch.charge_id, ch.store_id, ch.campaign_id, ch.period_id, CAST(ch.period_start_ts AS DATE) AS period_start,
    CAST(ch.period_end_ts AS DATE) AS period_end, coalesce(ch.charge, 0) AS charge, coalesce(ch.free_days, 0) AS free_days,
    pc.placement, pc.price
  FROM ad_charges ch LEFT JOIN per_campaign pc USING (campaign_id) WHERE ch.country = 'RO'
), last_su AS (
  SELECT campaign_id, arg_max(s, (s.store_id, coalesce(s.start_ts, TIMESTAMP '0001-01-01'), s.start_ts IS NOT NULL, s.signup_id)) AS last
  FROM (SELECT campaign_id, unnest(signups) AS s FROM ad_campaigns) GROUP BY campaign_id
), status AS (
  SELECT a.campaign_id, CASE WHEN l.last.state = 'disabled' THEN 'disabled' WHEN l.last.state = 'cost_aborted' THEN 'aborted'
       WHEN l.last.state = 'active' THEN CASE WHEN coalesce(a.end_ts < TIMESTAMP '2026-02-11 00:00:00', false) THEN 'finished' ELSE 'active' END
       WHEN a.state = 'aborted' THEN 'aborted' WHEN coalesce(a.end_ts < TIMESTAMP '2026-02-11 00:00:00', false) THEN 'finished'
       WHEN a.state = 'approved' THEN 'active' ELSE a.state END AS status
  FROM ad_campaigns a LEFT JOIN last_su l USING (campaign_id)
), cur AS (
  SELECT * FROM order_facts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1
), attribution AS (
  SELECT c.store_id, CAST(date_trunc('week', c.order_date) AS DATE) AS week_start, count(*) AS orders,
    count(*) FILTER (WHERE coalesce(d.is_sponsored, false)) AS sponsored_orders,
    count(*) FILTER (WHERE coalesce(d.is_home_placement, false)) AS home_orders,
    count(*) FILTER (WHERE coalesce(d.is_search_placement, false)) AS search_orders,
    coalesce(round(sum(c.gmv), 0), 0) AS gmv,
    coalesce(round(sum(c.gmv) FILTER (WHERE coalesce(d.is_sponsored, false)), 0), 0) AS sponsored_gmv
  FROM cur c JOIN order_details d USING (order_id)
  WHERE c.state = 'delivered' AND c.order_date BETWEEN DATE '2025-08-15' AND DATE '2026-02-11'
    AND c.store_id IN (SELECT store_id FROM signups)
  GROUP BY 1, 2
), summary AS (
  SELECT a.store_id,
    (SELECT count(*) FROM catalog k WHERE k.store_id = a.store_id) AS listings,
    (SELECT count(*) FROM catalog k JOIN status s USING (campaign_id) WHERE k.store_id = a.store_id AND s.status = 'active') AS active_listings,
    coalesce((SELECT sum(charge) FROM billing b WHERE b.store_id = a.store_id), 0) AS spend,
    coalesce((SELECT sum(free_days) FROM billing b WHERE b.store_id = a.store_id), 0) AS free_days,
    coalesce((SELECT sum(sponsored_orders) FROM attribution t WHERE t.store_id = a.store_id), 0) AS sponsored_orders,
    coalesce((SELECT sum(sponsored_gmv) FROM attribution t WHERE t.store_id = a.store_id), 0) AS sponsored_gmv
  FROM adv a
)
SELECT store_id, count(*) AS active_signups FROM signups WHERE state = 'active' GROUP BY 1
