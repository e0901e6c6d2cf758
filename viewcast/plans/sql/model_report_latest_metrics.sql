-- 'Key: value' lines of the newest report (greatest modified_at, then path).
WITH newest AS (SELECT path FROM report_lines ORDER BY modified_at DESC, path DESC LIMIT 1),
l AS (SELECT DISTINCT r.path, r.line_no, r.line FROM report_lines r JOIN newest USING (path)),
kv AS (SELECT path, trim(substr(line, 1, strpos(line, ':') - 1)) AS key, trim(substr(line, strpos(line, ':') + 1)) AS value
       FROM l WHERE strpos(line, ':') > 0)
SELECT path, key, value, TRY_CAST(value AS DOUBLE) AS value_num FROM kv WHERE key <> ''
