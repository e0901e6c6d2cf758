-- Level x class cells of the chi-square feature tests with rank, class shares and a one-line table text.
WITH p AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(publishedAt), '%Y-%m-%dT%H:%M:%SZ') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d') END, CASE WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M') WHEN regexp_full_match(trim(publishedAt), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(publishedAt), '%Y/%m/%d %H:%M:%S') END) AS published_at, CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END AS flag FROM videos),
e AS (SELECT p.*, coalesce(c.category_name, 'Unknown') AS category FROM p LEFT JOIN video_categories c ON p.categoryId = c.category_id
      WHERE video_id IS NOT NULL AND title IS NOT NULL AND channelId IS NOT NULL AND channelTitle IS NOT NULL
        AND categoryId IS NOT NULL AND view_count IS NOT NULL AND likes IS NOT NULL AND comment_count IS NOT NULL
        AND published_at IS NOT NULL AND flag IS NOT NULL
        AND published_at >= TIMESTAMP '2022-01-01' AND published_at < TIMESTAMP '2023-01-01'),
f AS (SELECT flag AS is_trending,
             CASE WHEN (tags IS NULL OR trim(tags) = '' OR lower(trim(tags)) = 'nan') THEN 0 ELSE CAST(len(list_filter(list_filter(list_transform(string_split(tags, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: contains(lower(title), lower(x)))) > 0 AS INTEGER) END AS tags_in_title,
             CASE WHEN isodow(published_at) >= 6 THEN 1 ELSE 0 END AS is_weekend,
             CASE WHEN hour(published_at) < 6 THEN 'dawn' WHEN hour(published_at) < 12 THEN 'morning' WHEN hour(published_at) < 18 THEN 'afternoon' ELSE 'evening' END AS time_period,
             category
      FROM e),
l AS (SELECT is_trending, 'tags_in_title' AS variable, CAST(tags_in_title AS VARCHAR) AS level FROM f
      UNION ALL SELECT is_trending, 'is_weekend', CAST(is_weekend AS VARCHAR) FROM f
      UNION ALL SELECT is_trending, 'time_period', time_period FROM f
      UNION ALL SELECT is_trending, 'category', category FROM f),
c AS (SELECT variable, level, count(*) FILTER (WHERE is_trending = 0) AS ordinary, count(*) FILTER (WHERE is_trending = 1) AS trending
      FROM l GROUP BY variable, level),
r AS (SELECT variable, level,
             CAST(row_number() OVER (PARTITION BY variable ORDER BY ordinary + trending DESC, level ASC NULLS LAST) AS INTEGER) AS level_rank,
             ordinary, trending,
             ordinary / sum(ordinary) OVER (PARTITION BY variable) AS share_of_ordinary,
             trending / sum(trending) OVER (PARTITION BY variable) AS share_of_trending
      FROM c),
t AS (SELECT variable, string_agg(printf('%s: ordinary=%d, trending=%d', coalesce(level, 'null'), ordinary, trending), '; ' ORDER BY level_rank) AS table_text
      FROM r WHERE level_rank <= 5 GROUP BY variable)
SELECT r.*, t.table_text FROM r JOIN t USING (variable)
