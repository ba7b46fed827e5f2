-- Per order with redemptions in the window: sorted distinct names and rounded sums.
SELECT order_id,
  list_sort(list_distinct(list(campaign_name))) AS promo_names,
  len(list_distinct(list(campaign_name))) AS promo_count,
  round(sum(discount), 2) AS discount,
  round(sum(platform_spend), 2) AS platform_spend,
  round(sum(store_spend), 2) AS store_spend
FROM redemptions WHERE order_date BETWEEN DATE '2025-12-17' AND DATE '2026-02-11'
GROUP BY order_id
