-- Channel-name digit / special-character shares, name length and log views by class over valid typed rows.
WITH d AS (SELECT DISTINCT * FROM videos),
v AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) AS published_at, CAST(COALESCE(CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(trending_date), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M:%S') END) AS DATE) AS trending_day,
             CASE WHEN regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END AS vc, CASE WHEN regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(likes) AS DOUBLE)) AS BIGINT) END AS lk, CASE WHEN regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(TRY_CAST(trim(comment_count) AS DOUBLE)) AS BIGINT) END AS cm, CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END AS flag FROM d),
typed AS (SELECT * FROM v WHERE video_id IS NOT NULL AND channelId IS NOT NULL AND published_at IS NOT NULL
          AND vc IS NOT NULL AND lk IS NOT NULL AND cm IS NOT NULL AND flag IS NOT NULL)
SELECT flag = 1 AS is_trending, count(*) AS "rows",
       avg(CASE WHEN regexp_matches(channelTitle, '[0-9]') THEN 1 ELSE 0 END) AS digit_share,
       avg(CASE WHEN regexp_matches(channelTitle, '[&@#$%\-_]') THEN 1 ELSE 0 END) AS special_share,
       avg(length(channelTitle)) AS mean_name_length,
       avg(CASE WHEN regexp_matches(channelTitle, '[0-9]') AND vc >= 0 THEN ln(1 + vc) END) AS mean_log_views_with_digit,
       avg(CASE WHEN NOT coalesce(regexp_matches(channelTitle, '[0-9]'), false) AND vc >= 0 THEN ln(1 + vc) END) AS mean_log_views_without_digit,
       avg(CASE WHEN regexp_matches(channelTitle, '[&@#$%\-_]') AND vc >= 0 THEN ln(1 + vc) END) AS mean_log_views_with_special,
       avg(CASE WHEN NOT coalesce(regexp_matches(channelTitle, '[&@#$%\-_]'), false) AND vc >= 0 THEN ln(1 + vc) END) AS mean_log_views_without_special
FROM typed GROUP BY flag = 1
