-- Per channel title over distinct trending rows: rows, mean views, mean like and comment rates, channel ids.
WITH d AS (SELECT DISTINCT * FROM videos),
t AS (
  SELECT channelTitle, channelId,
         CASE WHEN regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) ELSE 0 END AS v,
         CASE WHEN regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(likes) AS DOUBLE)) AS BIGINT) ELSE 0 END AS lk,
         CASE WHEN regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(comment_count) AS DOUBLE)) AS BIGINT) ELSE 0 END AS cm
  FROM d
  WHERE CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END = 1 AND channelTitle IS NOT NULL
)
SELECT channelTitle AS channel_title,
       count(*) AS channel_activity,
       avg(v) AS avg_views,
       avg(CASE WHEN v <> 0 THEN lk / v ELSE 0.0 END) AS avg_like_rate,
       avg(CASE WHEN v <> 0 THEN cm / v ELSE 0.0 END) AS avg_comment_rate,
       count(DISTINCT channelId) AS channel_ids
FROM t
GROUP BY channelTitle
