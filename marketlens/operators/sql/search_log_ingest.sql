-- One row per search id with a normalised query; rows without a time or with an empty query left out.
WITH s AS (SELECT * FROM search_log QUALIFY row_number() OVER (PARTITION BY search_id) = 1),
n AS (SELECT *, trim(regexp_replace(lower(query), '\s+', ' ', 'g')) AS query_norm FROM s)
SELECT search_id, search_ts, CAST(search_ts AS DATE) AS search_date, user_id, city_name, query_norm
FROM n WHERE search_ts IS NOT NULL AND query_norm IS NOT NULL AND query_norm <> ''
