-- Stores with delivered orders in the window plus idle stores, with display name and city.
WITH cur AS (
  SELECT * FROM order_facts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1
), d AS (
  SELECT * FROM cur WHERE state = 'delivered' AND order_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-11'
), latest AS (
  SELECT store_id, arg_max(store_name, (created_ts, order_id)) AS o_name, arg_max(city_name, (created_ts, order_id)) AS o_city
  FROM d GROUP BY 1
), ids AS (SELECT store_id FROM latest UNION SELECT store_id FROM stores)
SELECT ids.store_id, s.partner_id, coalesce(trim(s.store_name), trim(l.o_name)) AS name, s.short_name,
  trim(CASE WHEN l.store_id IS NOT NULL THEN l.o_city ELSE s.city_name END) AS city, l.store_id IS NOT NULL AS has_orders
FROM ids LEFT JOIN stores s USING (store_id) LEFT JOIN latest l USING (store_id)
