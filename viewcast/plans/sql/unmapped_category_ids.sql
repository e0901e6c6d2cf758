-- Category ids in videos without a name, with raw row counts.
SELECT v.categoryId AS category_id, count(*) AS "rows"
FROM videos v
WHERE v.categoryId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM video_categories c WHERE c.category_id = v.categoryId)
GROUP BY v.categoryId
