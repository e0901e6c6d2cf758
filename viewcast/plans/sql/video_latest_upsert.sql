-- One current row per video: latest trending day (null earliest), then views, likes, comments
-- (remaining ties: channel id, category id with missing lowest, publish time, flag).
WITH d AS (SELECT DISTINCT * FROM videos),
v AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) AS published_at, CAST(COALESCE(CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(trending_date), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M:%S') END) AS DATE) AS trending_day,
             CASE WHEN regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END AS vc, CASE WHEN regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(likes) AS DOUBLE)) AS BIGINT) END AS lk, CASE WHEN regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(comment_count) AS DOUBLE)) AS BIGINT) END AS cm, CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END AS flag FROM d),
typed AS (SELECT * FROM v WHERE video_id IS NOT NULL AND channelId IS NOT NULL AND published_at IS NOT NULL
          AND vc IS NOT NULL AND lk IS NOT NULL AND cm IS NOT NULL AND flag IS NOT NULL),
g AS (
  SELECT video_id,
         arg_max({'channel_id': channelId, 'category_id': categoryId, 'published_at': published_at,
                   'trending_day': trending_day, 'vc': vc, 'lk': lk, 'cm': cm, 'flag': flag},
                 {'has_day': trending_day IS NOT NULL, 'day': trending_day, 'vc': vc, 'lk': lk, 'cm': cm,
                   'ch': channelId, 'has_cat': categoryId IS NOT NULL, 'cat': categoryId, 'pub': published_at, 'fl': flag}) AS r,
         count(DISTINCT trending_day) AS snapshots,
         min(trending_day) AS first_trending_day
  FROM typed WHERE video_id IS NOT NULL GROUP BY video_id
)
SELECT video_id, r.channel_id AS channel_id, r.category_id AS category_id, r.published_at AS published_at,
       r.trending_day AS last_trending_day, first_trending_day, snapshots,
       r.vc AS view_count, r.lk AS likes, r.cm AS comment_count, r.flag = 1 AS is_trending
FROM g
