-- Effective status per campaign from its last sign-up, its state and whether it ended.
WITH s AS (
  SELECT campaign_id, arg_max(s, (s.store_id, coalesce(s.start_ts, TIMESTAMP '0001-01-01'), s.start_ts IS NOT NULL, s.signup_id)) AS last
  FROM (SELECT campaign_id, unnest(signups) AS s FROM ad_campaigns) GROUP BY campaign_id
), c AS (
  SELECT a.campaign_id, a.store_id, a.state, coalesce(a.end_ts < TIMESTAMP '2026-02-11 00:00:00', false) AS ended,
    s.last.signup_id AS last_signup_id, s.last.state AS su_state
  FROM ad_campaigns a LEFT JOIN s USING (campaign_id)
)
SELECT campaign_id, store_id, last_signup_id, ended,
  CASE WHEN su_state = 'disabled' THEN 'disabled' WHEN su_state = 'cost_aborted' THEN 'aborted'
       WHEN su_state = 'active' THEN CASE WHEN ended THEN 'finished' ELSE 'active' END
       WHEN state = 'aborted' THEN 'aborted' WHEN ended THEN 'finished' WHEN state = 'approved' THEN 'active'
       ELSE state END AS status
FROM c
