-- Per distinct trending row: channel mean views with and without the row.
WITH d AS (SELECT DISTINCT * FROM videos),
t AS (SELECT video_id, channelTitle, CASE WHEN regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) ELSE 0 END AS views FROM d WHERE CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END = 1 AND channelTitle IS NOT NULL),
s AS (SELECT channelTitle, count(*) AS n, sum(views) AS total FROM t GROUP BY channelTitle)
SELECT t.video_id, t.channelTitle AS channel_title, t.views, s.n,
       CAST(s.total AS DOUBLE) / s.n AS channel_avg_views,
       CASE WHEN s.n > 1 THEN CAST(s.total - t.views AS DOUBLE) / (s.n - 1) END AS loo_avg_views
FROM t JOIN s USING (channelTitle)
