-- Per distinct trending row: raw '|'-pieces, pieces in the top 0.1 % of tags, and their ratio.
WITH d AS (SELECT DISTINCT * FROM videos),
t AS (SELECT *, row_number() OVER () AS rid FROM d WHERE CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1 WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END = 1),
p AS (SELECT rid, video_id,
             CASE WHEN (tags IS NULL OR trim(tags) = '' OR lower(trim(tags)) = 'nan') THEN CAST([] AS VARCHAR[]) ELSE string_split(tags, '|') END AS arr FROM t),
e AS (SELECT rid, unnest(arr) AS tag FROM p),
f AS (SELECT tag, count(*) AS occ FROM e GROUP BY tag),
k AS (SELECT greatest(1, CAST(floor(count(*) * 0.001) AS BIGINT)) AS k FROM f),
pop AS (SELECT x.tag FROM (SELECT tag, row_number() OVER (ORDER BY occ DESC, tag ASC) AS rn FROM f) x CROSS JOIN k WHERE x.rn <= k.k),
c AS (SELECT e.rid, count(*) AS popular FROM e JOIN pop USING (tag) GROUP BY e.rid)
SELECT p.video_id,
       CAST(len(p.arr) AS INTEGER) AS tags_count,
       CAST(coalesce(c.popular, 0) AS INTEGER) AS popular_tags,
       CASE WHEN len(p.arr) > 0 THEN coalesce(c.popular, 0) / len(p.arr) ELSE 0.0 END AS popular_tag_ratio
FROM p LEFT JOIN c USING (rid)
