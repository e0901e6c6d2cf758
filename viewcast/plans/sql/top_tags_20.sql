-- The 20 most used tags with their share of all tag occurrences.
WITH d AS (SELECT DISTINCT * FROM videos),
t AS (SELECT video_id, tags FROM d WHERE CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END = 1 AND NOT (tags IS NULL OR trim(tags) = '' OR lower(trim(tags)) = 'nan')),
e AS (SELECT video_id, trim(unnest(string_split(tags, '|'))) AS tag FROM t),
f AS (SELECT tag, count(*) AS occurrences FROM e WHERE tag <> '' GROUP BY tag),
r AS (SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, tag ASC) AS INTEGER) AS rank, tag, occurrences,
             occurrences / sum(occurrences) OVER () AS share FROM f)
SELECT rank, tag, occurrences, share FROM r WHERE rank <= 20
