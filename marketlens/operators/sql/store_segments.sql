-- Sales segment code per store from segment and sub-segment texts, first match.
SELECT store_id,
  CASE WHEN segment IS NULL OR segment = '' OR segment = 'Missing' THEN 'none'
       WHEN contains(coalesce(subsegment, ''), 'International Chain') THEN 'IC'
       WHEN contains(segment, 'Enterprise') THEN 'ENT'
       WHEN contains(segment, 'Mid-market') THEN 'MM'
       WHEN contains(segment, 'SMB') THEN 'SMB' ELSE 'none' END AS segment_code
FROM stores
