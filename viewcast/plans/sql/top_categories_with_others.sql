-- Top 15 categories by trending rows, the rest folded into 'Others'.
WITH r AS (SELECT categoryId FROM videos WHERE CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END = 1 AND categoryId IS NOT NULL),
n AS (
  SELECT coalesce(c.category_name, 'ID: ' || CAST(r.categoryId AS VARCHAR)) AS category
  FROM r LEFT JOIN video_categories c ON r.categoryId = c.category_id
),
g AS (SELECT category, count(*) AS cnt FROM n GROUP BY category),
k AS (SELECT category, cnt, row_number() OVER (ORDER BY cnt DESC, category ASC) AS rn FROM g),
f AS (SELECT CASE WHEN rn <= 15 THEN category ELSE 'Others' END AS category, sum(cnt) AS cnt FROM k GROUP BY 1)
SELECT category, CAST(cnt AS BIGINT) AS "rows", cnt / sum(cnt) OVER () AS share FROM f
