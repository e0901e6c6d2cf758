-- Null and blank/'nan' counts per raw column with the missing share.
WITH x AS (
  SELECT 'video_id' AS column_name, count(*) FILTER (WHERE video_id IS NULL) AS null_count, CAST(count(*) FILTER (WHERE video_id IS NOT NULL AND (trim(video_id) = '' OR lower(trim(video_id)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS null_count, CAST(count(*) FILTER (WHERE title IS NOT NULL AND (trim(title) = '' OR lower(trim(title)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'publishedAt' AS column_name, count(*) FILTER (WHERE publishedAt IS NULL) AS null_count, CAST(count(*) FILTER (WHERE publishedAt IS NOT NULL AND (trim(publishedAt) = '' OR lower(trim(publishedAt)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'channelId' AS column_name, count(*) FILTER (WHERE channelId IS NULL) AS null_count, CAST(count(*) FILTER (WHERE channelId IS NOT NULL AND (trim(channelId) = '' OR lower(trim(channelId)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'channelTitle' AS column_name, count(*) FILTER (WHERE channelTitle IS NULL) AS null_count, CAST(count(*) FILTER (WHERE channelTitle IS NOT NULL AND (trim(channelTitle) = '' OR lower(trim(channelTitle)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'categoryId' AS column_name, count(*) FILTER (WHERE categoryId IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'trending_date' AS column_name, count(*) FILTER (WHERE trending_date IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trending_date IS NOT NULL AND (trim(trending_date) = '' OR lower(trim(trending_date)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'tags' AS column_name, count(*) FILTER (WHERE tags IS NULL) AS null_count, CAST(count(*) FILTER (WHERE tags IS NOT NULL AND (trim(tags) = '' OR lower(trim(tags)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'view_count' AS column_name, count(*) FILTER (WHERE view_count IS NULL) AS null_count, CAST(count(*) FILTER (WHERE view_count IS NOT NULL AND (trim(view_count) = '' OR lower(trim(view_count)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'likes' AS column_name, count(*) FILTER (WHERE likes IS NULL) AS null_count, CAST(count(*) FILTER (WHERE likes IS NOT NULL AND (trim(likes) = '' OR lower(trim(likes)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'comment_count' AS column_name, count(*) FILTER (WHERE comment_count IS NULL) AS null_count, CAST(count(*) FILTER (WHERE comment_count IS NOT NULL AND (trim(comment_count) = '' OR lower(trim(comment_count)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'comments_disabled' AS column_name, count(*) FILTER (WHERE comments_disabled IS NULL) AS null_count, CAST(count(*) FILTER (WHERE comments_disabled IS NOT NULL AND (trim(comments_disabled) = '' OR lower(trim(comments_disabled)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'description' AS column_name, count(*) FILTER (WHERE description IS NULL) AS null_count, CAST(count(*) FILTER (WHERE description IS NOT NULL AND (trim(description) = '' OR lower(trim(description)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
  UNION ALL
  SELECT 'is_trending' AS column_name, count(*) FILTER (WHERE is_trending IS NULL) AS null_count, CAST(count(*) FILTER (WHERE is_trending IS NOT NULL AND (trim(is_trending) = '' OR lower(trim(is_trending)) = 'nan')) AS BIGINT) AS blank_count, count(*) AS n FROM videos
)
SELECT column_name, null_count, blank_count, (null_count + blank_count) / n AS missing_share FROM x
