-- RO stores with a sign-up in an RO city, with their facets.
WITH cities AS (SELECT DISTINCT city_id FROM stores WHERE country = 'RO'),
s AS (SELECT unnest(signups) AS s FROM ad_campaigns),
signed AS (SELECT DISTINCT s.store_id FROM s WHERE s.city_id IN (SELECT city_id FROM cities))
SELECT store_id, store_name, city_name, coalesce(zone, 'Undefined') AS zone, manager, brand, group_name,
  CASE WHEN segment IS NULL OR segment = '' OR segment = 'Missing' THEN 'none'
       WHEN contains(coalesce(subsegment, ''), 'International Chain') THEN 'IC'
       WHEN contains(segment, 'Enterprise') THEN 'ENT'
       WHEN contains(segment, 'Mid-market') THEN 'MM'
       WHEN contains(segment, 'SMB') THEN 'SMB' ELSE 'none' END AS segment_code
FROM stores WHERE country = 'RO' AND store_id IN (SELECT store_id FROM signed)
