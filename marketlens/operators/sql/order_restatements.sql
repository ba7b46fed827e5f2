-- Orders with two or more distinct versions: first and final state and refund, delay in hours.
WITH v AS (SELECT DISTINCT order_id, store_id, updated_ts, state, refunded FROM order_facts)
SELECT order_id,
  arg_max(store_id, updated_ts) AS store_id,
  count(DISTINCT updated_ts) AS versions,
  arg_min(state, updated_ts) AS first_state,
  arg_max(state, updated_ts) AS final_state,
  arg_min([refunded], updated_ts)[1] AS first_refunded,
  arg_max([refunded], updated_ts)[1] AS final_refunded,
  (epoch_us(max(updated_ts)) - epoch_us(min(updated_ts))) / 3600000000.0 AS delay_hours
FROM v GROUP BY order_id HAVING count(DISTINCT updated_ts) >= 2
