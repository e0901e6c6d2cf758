-- Occurrences and distinct videos of each trimmed '|'-tag over distinct trending rows.
WITH d AS (SELECT DISTINCT * FROM videos),
t AS (SELECT video_id, tags FROM d WHERE CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END = 1 AND NOT (tags IS NULL OR trim(tags) = '' OR lower(trim(tags)) = 'nan')),
e AS (SELECT video_id, trim(unnest(string_split(tags, '|'))) AS tag FROM t)
SELECT tag, count(*) AS occurrences, count(DISTINCT video_id) AS videos
FROM e WHERE tag <> '' GROUP BY tag
