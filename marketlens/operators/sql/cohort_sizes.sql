-- Each chosen trait with its smallest name and distinct member count.
WITH m AS (SELECT store_id, unnest(traits) AS t FROM stores),
ids AS (SELECT unnest([301, 302, 303])::BIGINT AS trait_id)
SELECT ids.trait_id,
  (SELECT min(t.trait_name COLLATE "binary") FROM m WHERE t.trait_id = ids.trait_id) AS trait_name,
  (SELECT count(DISTINCT store_id) FROM m WHERE t.trait_id = ids.trait_id AND t.created_date >= DATE '2026-01-01'
     AND t.is_deleted = false) AS stores
FROM ids
