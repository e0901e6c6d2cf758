-- One id per category name: the largest, and how many ids share the name.
SELECT category_name, max(category_id) AS category_id, CAST(count(*) AS INTEGER) AS ids
FROM video_categories
GROUP BY category_name
