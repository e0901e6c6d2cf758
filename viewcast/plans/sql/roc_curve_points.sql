-- ROC points at every distinct score plus the +infinity start.
WITH l AS (SELECT DISTINCT * FROM prediction_log WHERE label IS NOT NULL),
s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM l GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM s),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn FROM l)
SELECT CAST('inf' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT c.score, CASE WHEN (t.nn) <> 0 THEN (c.fp) / (t.nn) ELSE 0.0 END, CASE WHEN (t.np) <> 0 THEN (c.tp) / (t.np) ELSE 0.0 END FROM c CROSS JOIN t
