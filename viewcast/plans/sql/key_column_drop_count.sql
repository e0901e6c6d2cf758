-- Rows missing each key column, rows missing any, and rows kept.
WITH p AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) AS published_at, CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END AS flag FROM videos),
m AS (SELECT video_id IS NULL AS m_video_id, title IS NULL AS m_title, published_at IS NULL AS m_publishedAt,
             channelId IS NULL AS m_channelId, channelTitle IS NULL AS m_channelTitle, categoryId IS NULL AS m_categoryId,
             view_count IS NULL AS m_view_count, likes IS NULL AS m_likes, comment_count IS NULL AS m_comment_count,
             flag IS NULL AS m_is_trending FROM p),
a AS (SELECT *, m_video_id OR m_title OR m_publishedAt OR m_channelId OR m_channelTitle OR m_categoryId OR m_view_count
                OR m_likes OR m_comment_count OR m_is_trending AS m_any FROM m)
SELECT 'video_id' AS column_name, count(*) FILTER (WHERE m_video_id) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'title' AS column_name, count(*) FILTER (WHERE m_title) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'publishedAt' AS column_name, count(*) FILTER (WHERE m_publishedAt) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'channelId' AS column_name, count(*) FILTER (WHERE m_channelId) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'channelTitle' AS column_name, count(*) FILTER (WHERE m_channelTitle) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'categoryId' AS column_name, count(*) FILTER (WHERE m_categoryId) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'view_count' AS column_name, count(*) FILTER (WHERE m_view_count) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'likes' AS column_name, count(*) FILTER (WHERE m_likes) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'comment_count' AS column_name, count(*) FILTER (WHERE m_comment_count) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'is_trending' AS column_name, count(*) FILTER (WHERE m_is_trending) AS missing, CAST(NULL AS BIGINT) AS kept FROM a
UNION ALL
SELECT 'any', count(*) FILTER (WHERE m_any), count(*) FILTER (WHERE NOT m_any) FROM a
