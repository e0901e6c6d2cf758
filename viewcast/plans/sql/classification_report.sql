-- Per-class precision, recall, F1 and support at 0.5, with averages and accuracy.
WITH l AS (SELECT DISTINCT * FROM prediction_log WHERE label IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
             count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
             count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp FROM l),
p AS (SELECT *, CASE WHEN (tn + fn) <> 0 THEN (tn) / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN (tn + fp) <> 0 THEN (tn) / (tn + fp) ELSE 0.0 END AS r0,
             CASE WHEN (tp + fp) <> 0 THEN (tp) / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN (tp + fn) <> 0 THEN (tp) / (tp + fn) ELSE 0.0 END AS r1,
             tn + fp AS s0, tp + fn AS s1 FROM c),
q AS (SELECT *, CASE WHEN (p0 + r0) <> 0 THEN (2 * p0 * r0) / (p0 + r0) ELSE 0.0 END AS f0, CASE WHEN (p1 + r1) <> 0 THEN (2 * p1 * r1) / (p1 + r1) ELSE 0.0 END AS f1 FROM p)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM q
UNION ALL SELECT '1', p1, r1, f1, s1 FROM q
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM q
UNION ALL SELECT 'weighted avg', CASE WHEN (s0 + s1) <> 0 THEN (p0 * s0 + p1 * s1) / (s0 + s1) ELSE 0.0 END, CASE WHEN (s0 + s1) <> 0 THEN (r0 * s0 + r1 * s1) / (s0 + s1) ELSE 0.0 END, CASE WHEN (s0 + s1) <> 0 THEN (f0 * s0 + f1 * s1) / (s0 + s1) ELSE 0.0 END, s0 + s1 FROM q
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN (s0 + s1) <> 0 THEN (tp + tn) / (s0 + s1) ELSE 0.0 END, s0 + s1 FROM q
