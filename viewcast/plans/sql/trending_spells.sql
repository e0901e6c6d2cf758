-- Unbroken runs of trending days per video, with the gap before each.
WITH d AS (SELECT DISTINCT * FROM videos),
v AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) AS published_at, CAST(COALESCE(CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(trending_date), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M:%S') END) AS DATE) AS trending_day,
             CASE WHEN regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END AS vc, CASE WHEN regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(likes) AS DOUBLE)) AS BIGINT) END AS lk, CASE WHEN regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(comment_count) AS DOUBLE)) AS BIGINT) END AS cm, CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END AS flag FROM d),
typed AS (SELECT * FROM v WHERE video_id IS NOT NULL AND channelId IS NOT NULL AND published_at IS NOT NULL
          AND vc IS NOT NULL AND lk IS NOT NULL AND cm IS NOT NULL AND flag IS NOT NULL),
t AS (SELECT * FROM typed WHERE trending_day IS NOT NULL),
g AS (SELECT video_id, trending_day, max(vc) AS views, min(published_at) AS pub FROM t GROUP BY video_id, trending_day),
r AS (SELECT *, trending_day - CAST(row_number() OVER (PARTITION BY video_id ORDER BY trending_day) AS INTEGER) AS run FROM g),
s AS (SELECT video_id, min(trending_day) AS first_day, max(trending_day) AS last_day, count(*) AS days,
             arg_min(views, trending_day) AS first_views, arg_max(views, trending_day) AS last_views
      FROM r GROUP BY video_id, run)
SELECT video_id, row_number() OVER w AS spell_no, first_day, last_day, days,
       first_day - lag(last_day) OVER w - 1 AS gap_days, first_views, last_views
FROM s WINDOW w AS (PARTITION BY video_id ORDER BY first_day)
