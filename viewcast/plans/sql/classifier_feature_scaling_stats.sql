-- Median fill value and population mean/deviation per numeric classifier feature.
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
SELECT 'title_length' AS feature, CAST(quantile_cont(title_length, 0.5) AS DOUBLE) AS median, avg(title_length) AS mean, stddev_pop(title_length) AS std_pop, CASE WHEN stddev_pop(title_length) = 0 THEN 1.0 ELSE stddev_pop(title_length) END AS scale FROM f
UNION ALL
SELECT 'question_exclamation_count' AS feature, CAST(quantile_cont(question_exclamation_count, 0.5) AS DOUBLE) AS median, avg(question_exclamation_count) AS mean, stddev_pop(question_exclamation_count) AS std_pop, CASE WHEN stddev_pop(question_exclamation_count) = 0 THEN 1.0 ELSE stddev_pop(question_exclamation_count) END AS scale FROM f
UNION ALL
SELECT 'tag_count' AS feature, CAST(quantile_cont(tag_count, 0.5) AS DOUBLE) AS median, avg(tag_count) AS mean, stddev_pop(tag_count) AS std_pop, CASE WHEN stddev_pop(tag_count) = 0 THEN 1.0 ELSE stddev_pop(tag_count) END AS scale FROM f
UNION ALL
SELECT 'hour' AS feature, CAST(quantile_cont(hour, 0.5) AS DOUBLE) AS median, avg(hour) AS mean, stddev_pop(hour) AS std_pop, CASE WHEN stddev_pop(hour) = 0 THEN 1.0 ELSE stddev_pop(hour) END AS scale FROM f
UNION ALL
SELECT 'tags_in_title' AS feature, CAST(quantile_cont(tags_in_title, 0.5) AS DOUBLE) AS median, avg(tags_in_title) AS mean, stddev_pop(tags_in_title) AS std_pop, CASE WHEN stddev_pop(tags_in_title) = 0 THEN 1.0 ELSE stddev_pop(tags_in_title) END AS scale FROM f
UNION ALL
SELECT 'is_weekend' AS feature, CAST(quantile_cont(is_weekend, 0.5) AS DOUBLE) AS median, avg(is_weekend) AS mean, stddev_pop(is_weekend) AS std_pop, CASE WHEN stddev_pop(is_weekend) = 0 THEN 1.0 ELSE stddev_pop(is_weekend) END AS scale FROM f
