-- Sign-up elements of ad campaigns whose city belongs to RO.
WITH cities AS (SELECT DISTINCT city_id FROM stores WHERE country = 'RO'),
s AS (SELECT campaign_id, unnest(signups) AS s FROM ad_campaigns)
SELECT s.signup_id, campaign_id, s.store_id, s.city_id, s.start_ts, s.end_ts, s.state, s.signup_type
FROM s WHERE s.city_id IN (SELECT city_id FROM cities)
