-- Precision and recall at every distinct score plus the (recall 0, precision 1) end point.
WITH l AS (SELECT DISTINCT * FROM prediction_log WHERE label IS NOT NULL),
s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM l GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM s),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS np FROM l)
SELECT c.score AS threshold, CASE WHEN (c.tp + c.fp) <> 0 THEN (c.tp) / (c.tp + c.fp) ELSE 0.0 END AS precision, CASE WHEN (t.np) <> 0 THEN (c.tp) / (t.np) ELSE 0.0 END AS recall FROM c CROSS JOIN t
UNION ALL
SELECT NULL, 1.0, 0.0
