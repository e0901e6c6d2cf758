-- Row-wise parse of publish and trending times in the five accepted layouts.
SELECT video_id, publishedAt,
       COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) AS published_at,
       COALESCE(CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(trending_date), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(trending_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trending_date), '%Y/%m/%d %H:%M:%S') END) AS trending_at,
       CAST(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') AND try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN 1
            WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 2
            WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(publishedAt), '%Y-%m-%d') IS NOT NULL THEN 3
            WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(trim(publishedAt), '%Y/%m/%d') IS NOT NULL THEN 4
            WHEN COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) IS NOT NULL THEN 5 END AS INTEGER) AS format_index
FROM videos
