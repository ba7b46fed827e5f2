-- Discount and free-delivery promotion names grouped under one normalised label.
WITH n AS (SELECT DISTINCT campaign_name FROM redemptions),
x AS (
  SELECT campaign_name,
    regexp_extract(campaign_name, '(?i)(\d+)%\s*%?\s*(Menu|Item)\s*Discount.*?(\d+)%\s*On Provider', ['pct', 'kind', 'share']) AS d,
    regexp_matches(campaign_name, '(?i)(\d+)%\s*%?\s*(Menu|Item)\s*Discount.*?(\d+)%\s*On Provider') AS is_disc,
    regexp_matches(campaign_name, '(?i)Free Delivery') AS is_free,
    nullif(regexp_extract(campaign_name, '(?i)Up to (\d+)', 1), '') AS cap
  FROM n
), k AS (
  SELECT campaign_name,
    CASE WHEN is_disc THEN TRY_CAST(d.pct AS INTEGER) || '% ' || lower(d.kind) || ' – ' || (100 - TRY_CAST(d.share AS INTEGER)) || '/' || TRY_CAST(d.share AS INTEGER)
         WHEN is_free THEN 'free delivery' || coalesce(' up to ' || TRY_CAST(cap AS INTEGER), '') END AS label_key
  FROM x
)
SELECT label_key, list_sort(list(campaign_name)) AS names, count(*) AS name_count FROM k WHERE label_key IS NOT NULL GROUP BY 1
