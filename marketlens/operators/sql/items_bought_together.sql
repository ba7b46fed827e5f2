-- Item pairs of each store that share an order, with their lift and rank.
WITH cur AS (SELECT * FROM order_facts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1),
i AS (SELECT DISTINCT c.store_id, c.order_id, lower(trim(b.name)) AS item FROM basket_items b JOIN cur c USING (order_id)
      WHERE c.state = 'delivered' AND b.total_price > 0 AND trim(b.name) <> ''),
n AS (SELECT store_id, count(DISTINCT order_id) AS n FROM i GROUP BY 1),
k AS (SELECT store_id, item, count(*) AS k FROM i GROUP BY 1, 2),
p AS (SELECT a.store_id, a.item AS item_a, b.item AS item_b, count(*) AS orders_together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2, 3)
SELECT p.store_id, item_a, item_b, orders_together, ka.k AS orders_a, kb.k AS orders_b,
  CAST(orders_together AS DOUBLE) * n / (CAST(ka.k AS DOUBLE) * kb.k) AS lift,
  row_number() OVER (PARTITION BY p.store_id ORDER BY orders_together DESC, item_a, item_b) AS rank
FROM p JOIN n USING (store_id) JOIN k ka ON ka.store_id = p.store_id AND ka.item = item_a JOIN k kb ON kb.store_id = p.store_id AND kb.item = item_b
