-- Each raw truth spelling of is_trending and comments_disabled, its 1/0 and frequency.
WITH s AS (
  SELECT 'is_trending' AS column_name, is_trending AS raw_value FROM videos
  UNION ALL
  SELECT 'comments_disabled' AS column_name, comments_disabled AS raw_value FROM videos
)
SELECT column_name, raw_value,
       CASE WHEN lower(trim(raw_value)) IN ('1', '1.0', 'true') THEN 1
            WHEN lower(trim(raw_value)) IN ('0', '0.0', 'false') THEN 0 END AS normalized,
       count(*) AS "rows"
FROM s GROUP BY column_name, raw_value
