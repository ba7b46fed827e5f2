-- Daily price and upper-cased currency parsed from each campaign's pricing JSON.
WITH p AS (
  SELECT campaign_id,
    CASE WHEN json_valid(pricing) AND json_type(pricing, '$.price') = 'VARCHAR' THEN json_extract_string(pricing, '$.price') END AS price_text
  FROM ad_campaigns
)
SELECT campaign_id,
  CASE WHEN regexp_full_match(price_text, '\s*(\d+(\.\d+)?)\s*(\p{L}\S*)') THEN TRY_CAST(regexp_extract(price_text, '^\s*(\d+(\.\d+)?)', 1) AS DECIMAL(18, 4)) END AS price,
  CASE WHEN regexp_full_match(price_text, '\s*(\d+(\.\d+)?)\s*(\p{L}\S*)') THEN upper(regexp_extract(price_text, '^\s*\d+(\.\d+)?\s*(\S*)$', 2)) END AS currency
FROM p
