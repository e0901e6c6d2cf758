-- Quartiles, 1.5 IQR whiskers and outliers per feature and class.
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
      FROM e),
l AS (SELECT 'title_length' AS feature, is_trending, CAST(title_length AS DOUBLE) AS v FROM f UNION ALL SELECT 'question_exclamation_count' AS feature, is_trending, CAST(question_exclamation_count AS DOUBLE) AS v FROM f UNION ALL SELECT 'tag_count' AS feature, is_trending, CAST(tag_count AS DOUBLE) AS v FROM f),
q AS (SELECT feature, is_trending, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM l GROUP BY feature, is_trending),
w AS (SELECT q.feature, q.is_trending, min(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             max(l.v) FILTER (WHERE l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q JOIN l USING (feature, is_trending) GROUP BY q.feature, q.is_trending),
o AS (SELECT w.feature, w.is_trending, count(*) FILTER (WHERE l.v < w.lower_whisker OR l.v > w.upper_whisker) AS outliers
      FROM w JOIN l USING (feature, is_trending) GROUP BY w.feature, w.is_trending)
SELECT q.feature, q.is_trending, q.n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker, o.outliers
FROM q JOIN w USING (feature, is_trending) JOIN o USING (feature, is_trending)
