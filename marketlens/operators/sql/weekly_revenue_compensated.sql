-- Weekly revenue over delivered orders with a money row (running week dropped), plus compensation.
WITH cur AS (
  SELECT * FROM order_facts
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1
), m AS (
  SELECT DISTINCT * FROM order_money WHERE order_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-11'
), d AS (
  SELECT c.*, CAST(date_trunc('week', c.order_date) AS DATE) AS week_start,
    (coalesce(m.platform_delivery_cost_eur, 0) + coalesce(m.platform_menu_cost_eur, 0)) * m.fx_rate AS comp
  FROM cur c JOIN m USING (order_id)
  WHERE c.state = 'delivered' AND c.order_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-08'
)
SELECT store_id, week_start, count(*) AS orders,
  round(sum(price_after_discount), 0) AS revenue,
  round(sum(commission * 1.2), 0) AS fees,
  round(sum(coalesce(refunded, 0)), 0) AS refunds,
  round(sum(comp), 0) AS compensation,
  round(sum(coalesce(price_after_discount, 0)) - sum(coalesce(commission * 1.2, 0)) - sum(coalesce(refunded, 0))
        + sum(coalesce(comp, 0)), 0) AS net_income
FROM d GROUP BY store_id, week_start
