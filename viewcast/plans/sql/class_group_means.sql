-- Mean of each numeric classifier feature per class over eligible rows.
WITH p AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) AS published_at, CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END AS flag FROM videos),
e AS (SELECT p.*, coalesce(c.category_name, 'Unknown') AS category FROM p LEFT JOIN video_categories c ON p.categoryId = c.category_id
      WHERE video_id IS NOT NULL AND title IS NOT NULL AND channelId IS NOT NULL AND channelTitle IS NOT NULL
        AND categoryId IS NOT NULL AND view_count IS NOT NULL AND likes IS NOT NULL AND comment_count IS NOT NULL
        AND published_at IS NOT NULL AND flag IS NOT NULL
        AND published_at >= TIMESTAMP '2022-01-01' AND published_at < TIMESTAMP '2023-01-01'),
f AS (SELECT flag AS is_trending,
             length(title) AS title_length,
             length(title) - length(replace(replace(title, '?', ''), '!', '')) AS question_exclamation_count,
             CASE WHEN (tags IS NULL OR trim(tags) = '' OR lower(trim(tags)) = 'nan') THEN 0 ELSE len(list_filter(list_transform(string_split(tags, ','), lambda x: trim(x)), lambda x: x <> '')) END AS tag_count,
             hour(published_at) AS hour,
             CASE WHEN (tags IS NULL OR trim(tags) = '' OR lower(trim(tags)) = 'nan') THEN 0 ELSE CAST(len(list_filter(list_filter(list_transform(string_split(tags, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: contains(lower(title), lower(x)))) > 0 AS INTEGER) END AS tags_in_title,
             CASE WHEN isodow(published_at) >= 6 THEN 1 ELSE 0 END AS is_weekend
      FROM e)
SELECT 'title_length' AS feature, avg(title_length) FILTER (WHERE is_trending = 1) AS mean_trending, avg(title_length) FILTER (WHERE is_trending = 0) AS mean_ordinary, avg(title_length) FILTER (WHERE is_trending = 1) - avg(title_length) FILTER (WHERE is_trending = 0) AS diff, count(*) FILTER (WHERE is_trending = 1) AS n_trending, count(*) FILTER (WHERE is_trending = 0) AS n_ordinary FROM f
UNION ALL
SELECT 'question_exclamation_count' AS feature, avg(question_exclamation_count) FILTER (WHERE is_trending = 1) AS mean_trending, avg(question_exclamation_count) FILTER (WHERE is_trending = 0) AS mean_ordinary, avg(question_exclamation_count) FILTER (WHERE is_trending = 1) - avg(question_exclamation_count) FILTER (WHERE is_trending = 0) AS diff, count(*) FILTER (WHERE is_trending = 1) AS n_trending, count(*) FILTER (WHERE is_trending = 0) AS n_ordinary FROM f
UNION ALL
SELECT 'tag_count' AS feature, avg(tag_count) FILTER (WHERE is_trending = 1) AS mean_trending, avg(tag_count) FILTER (WHERE is_trending = 0) AS mean_ordinary, avg(tag_count) FILTER (WHERE is_trending = 1) - avg(tag_count) FILTER (WHERE is_trending = 0) AS diff, count(*) FILTER (WHERE is_trending = 1) AS n_trending, count(*) FILTER (WHERE is_trending = 0) AS n_ordinary FROM f
UNION ALL
SELECT 'hour' AS feature, avg(hour) FILTER (WHERE is_trending = 1) AS mean_trending, avg(hour) FILTER (WHERE is_trending = 0) AS mean_ordinary, avg(hour) FILTER (WHERE is_trending = 1) - avg(hour) FILTER (WHERE is_trending = 0) AS diff, count(*) FILTER (WHERE is_trending = 1) AS n_trending, count(*) FILTER (WHERE is_trending = 0) AS n_ordinary FROM f
UNION ALL
SELECT 'tags_in_title' AS feature, avg(tags_in_title) FILTER (WHERE is_trending = 1) AS mean_trending, avg(tags_in_title) FILTER (WHERE is_trending = 0) AS mean_ordinary, avg(tags_in_title) FILTER (WHERE is_trending = 1) - avg(tags_in_title) FILTER (WHERE is_trending = 0) AS diff, count(*) FILTER (WHERE is_trending = 1) AS n_trending, count(*) FILTER (WHERE is_trending = 0) AS n_ordinary FROM f
UNION ALL
SELECT 'is_weekend' AS feature, avg(is_weekend) FILTER (WHERE is_trending = 1) AS mean_trending, avg(is_weekend) FILTER (WHERE is_trending = 0) AS mean_ordinary, avg(is_weekend) FILTER (WHERE is_trending = 1) - avg(is_weekend) FILTER (WHERE is_trending = 0) AS diff, count(*) FILTER (WHERE is_trending = 1) AS n_trending, count(*) FILTER (WHERE is_trending = 0) AS n_ordinary FROM f
