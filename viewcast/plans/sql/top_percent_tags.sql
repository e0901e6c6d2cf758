-- The top 1 % of distinct tags by occurrences (at least one), with the distinct total.
WITH d AS (SELECT DISTINCT * FROM videos),
t AS (SELECT video_id, tags FROM d WHERE CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END = 1 AND NOT (tags IS NULL OR trim(tags) = '' OR lower(trim(tags)) = 'nan')),
e AS (SELECT video_id, trim(unnest(string_split(tags, '|'))) AS tag FROM t),
f AS (SELECT tag, count(*) AS occurrences FROM e WHERE tag <> '' GROUP BY tag),
u AS (SELECT count(*) AS n FROM f),
r AS (SELECT row_number() OVER (ORDER BY occurrences DESC, tag ASC) AS rank, tag, occurrences FROM f)
SELECT CAST(r.rank AS INTEGER) AS rank, r.tag, r.occurrences, u.n AS distinct_tags
FROM r CROSS JOIN u
WHERE r.rank <= greatest(1, CAST(floor(u.n * 0.01) AS BIGINT))
