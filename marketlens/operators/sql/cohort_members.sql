-- Memberships of traits 301-303 created since 2026-01-01 and not deleted, repeats kept.
SELECT t.trait_id, store_id, t.created_date FROM (SELECT store_id, unnest(traits) AS t FROM stores)
WHERE t.trait_id IN (301, 302, 303) AND t.created_date >= DATE '2026-01-01' AND t.is_deleted = false
