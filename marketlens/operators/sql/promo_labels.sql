-- Each distinct promotion name classified by the first rule that fits, whatever its case.
WITH names AS (SELECT DISTINCT campaign_name, lower(campaign_name) AS n FROM redemptions),
discounts AS (
  SELECT campaign_name, subject,
    TRY_CAST(regexp_extract(n, '([0-9]+)% ' || subject || ' discount', 1) AS INTEGER) AS pct,
    TRY_CAST(regexp_extract(regexp_extract(n, '(?s)[0-9]+% ' || subject || ' discount(.*)', 1), '([0-9]+)% on provider', 1) AS INTEGER) AS share
  FROM names, (VALUES ('menu'), ('item')) AS s(subject)
),
stated AS (
  SELECT campaign_name, arg_max(subject, subject) AS subject, arg_max(pct, subject) AS pct, arg_max(share, subject) AS share
  FROM discounts WHERE share IS NOT NULL GROUP BY campaign_name
),
kinds AS (
  SELECT campaign_name, n, pct, share,
    CASE WHEN subject IS NOT NULL THEN subject WHEN contains(n, 'free delivery') THEN 'free_delivery'
         WHEN contains(n, 'provider targeting') THEN 'targeting' ELSE 'other' END AS kind,
    substr(n, strpos(n, 'provider targeting') + 18) AS whom
  FROM names LEFT JOIN stated USING (campaign_name)
)
SELECT campaign_name, kind, pct, share AS store_share, 100 - share AS platform_share,
  CASE WHEN kind = 'free_delivery' THEN TRY_CAST(regexp_extract(n, 'up to ([0-9]+)', 1) AS INTEGER) END AS cap,
  CASE WHEN kind <> 'targeting' THEN NULL WHEN contains(whom, 'new city') THEN 'new_city' WHEN contains(whom, 'signup') THEN 'signup'
       WHEN contains(whom, 'reactivation') THEN 'reactivation' WHEN contains(whom, 'engagement') THEN 'engagement' ELSE 'plain' END AS target,
  CASE WHEN kind = 'other' THEN CASE WHEN length(campaign_name) > 40 THEN substr(campaign_name, 1, 37) || '…' ELSE campaign_name END END AS label
FROM kinds
