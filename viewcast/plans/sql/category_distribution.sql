-- Rows per category name and class with shares and in-class ranks.
WITH r AS (SELECT CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END AS is_trending, categoryId FROM videos),
r2 AS (SELECT * FROM r WHERE is_trending IS NOT NULL AND categoryId IS NOT NULL),
n AS (
  SELECT coalesce(c.category_name, 'ID: ' || CAST(r2.categoryId AS VARCHAR)) AS category, r2.is_trending
  FROM r2 LEFT JOIN video_categories c ON r2.categoryId = c.category_id
),
g AS (SELECT category, is_trending, count(*) AS cnt FROM n GROUP BY category, is_trending)
SELECT category, is_trending, cnt AS "rows",
       cnt / sum(cnt) OVER (PARTITION BY is_trending) AS share,
       CAST(row_number() OVER (PARTITION BY is_trending ORDER BY cnt DESC, category ASC) AS INTEGER) AS rank
FROM g
