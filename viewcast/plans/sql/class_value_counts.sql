-- Rows per class and per (class, time period) with shares.
WITH p AS (SELECT *, CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END AS flag, COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) AS published_at, CASE WHEN regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) ELSE 0 END AS views, CASE WHEN regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(likes) AS DOUBLE)) AS BIGINT) ELSE 0 END AS lk FROM videos),
r AS (SELECT * FROM p WHERE flag IS NOT NULL AND published_at IS NOT NULL),
c AS (SELECT flag AS is_trending, CASE WHEN hour(published_at) < 6 THEN 'dawn' WHEN hour(published_at) < 12 THEN 'morning' WHEN hour(published_at) < 18 THEN 'afternoon' ELSE 'evening' END AS time_period, count(*) AS cnt FROM r GROUP BY 1, 2),
a AS (SELECT is_trending, 'all' AS time_period, sum(cnt) AS cnt FROM c GROUP BY 1),
u AS (SELECT * FROM c UNION ALL SELECT * FROM a)
SELECT is_trending, time_period, CAST(cnt AS BIGINT) AS "rows",
       cnt / (SELECT sum(cnt) FROM a WHERE a.is_trending = u.is_trending) AS share_of_class,
       cnt / (SELECT sum(cnt) FROM a) AS share_of_all
FROM u
