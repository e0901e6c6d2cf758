-- Shares of rows and views held by the top 1, 10 and 100 channels.
WITH d AS (SELECT DISTINCT * FROM videos),
v AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) AS published_at, CAST(COALESCE(CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(trending_date), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M:%S') END) AS DATE) AS trending_day,
             CASE WHEN regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END AS vc, CASE WHEN regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(likes) AS DOUBLE)) AS BIGINT) END AS lk, CASE WHEN regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(comment_count) AS DOUBLE)) AS BIGINT) END AS cm, CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END AS flag FROM d),
typed AS (SELECT * FROM v WHERE video_id IS NOT NULL AND channelId IS NOT NULL AND published_at IS NOT NULL
          AND vc IS NOT NULL AND lk IS NOT NULL AND cm IS NOT NULL AND flag IS NOT NULL),
c AS (SELECT channelId, count(*) AS cnt, sum(vc) AS views FROM typed GROUP BY channelId),
r AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, channelId ASC) AS rn FROM c),
t AS (SELECT sum(cnt) AS all_rows, sum(views) AS all_views, count(*) AS channels FROM c),
s AS (SELECT * FROM (VALUES (1), (10), (100)) x(top_n))
SELECT CAST(s.top_n AS INTEGER) AS top_n,
       (SELECT coalesce(sum(cnt), 0) FROM r WHERE rn <= s.top_n) / t.all_rows AS row_share,
       CASE WHEN t.all_views <> 0 THEN CAST((SELECT coalesce(sum(views), 0) FROM r WHERE rn <= s.top_n) AS DOUBLE) / CAST(t.all_views AS DOUBLE) END AS view_share,
       t.channels
FROM s CROSS JOIN t
