-- Active or hidden RO stores with sorted distinct cohort trait ids.
WITH m AS (
  SELECT store_id, t.trait_id FROM (SELECT store_id, unnest(traits) AS t FROM stores)
  WHERE t.trait_id IN (301, 302, 303) AND t.created_date >= DATE '2026-01-01' AND t.is_deleted = false
), g AS (SELECT store_id, list_sort(list_distinct(list(trait_id))) AS ids FROM m GROUP BY store_id)
SELECT s.store_id, s.store_name, s.city_name, s.status, coalesce(g.ids, []::BIGINT[]) AS trait_ids,
  len(coalesce(g.ids, []::BIGINT[])) > 0 AS in_cohort
FROM stores s LEFT JOIN g USING (store_id) WHERE s.country = 'RO' AND s.status IN ('active', 'hidden')
