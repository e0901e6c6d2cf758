-- Best sweep threshold per metric against the default 0.5.
WITH l AS (SELECT DISTINCT * FROM prediction_log WHERE label IS NOT NULL),
g AS (SELECT i, CAST(i AS DOUBLE) * CAST(0.01 AS DOUBLE) AS threshold FROM range(101) r(i)),
c AS (SELECT g.i, g.threshold,
        count(*) FILTER (WHERE l.label = 1 AND l.score >= g.threshold) AS tp,
        count(*) FILTER (WHERE l.label = 0 AND l.score >= g.threshold) AS fp,
        count(*) FILTER (WHERE l.label = 1 AND l.score < g.threshold) AS fn,
        count(*) FILTER (WHERE l.label = 0 AND l.score < g.threshold) AS tn
      FROM g CROSS JOIN l GROUP BY g.i, g.threshold),
m AS (SELECT i, threshold, CASE WHEN (tp + fp) <> 0 THEN (tp) / (tp + fp) ELSE 0.0 END AS precision, CASE WHEN (tp + fn) <> 0 THEN (tp) / (tp + fn) ELSE 0.0 END AS recall,
        CASE WHEN (tn + fp) <> 0 THEN (tn) / (tn + fp) ELSE 0.0 END AS specificity, CASE WHEN (tp + tn + fp + fn) <> 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy FROM c),
s AS (SELECT i, threshold, precision, recall, CASE WHEN (precision + recall) <> 0 THEN (2 * precision * recall) / (precision + recall) ELSE 0.0 END AS f1, accuracy,
        (recall + specificity) / 2 AS balanced_accuracy, recall + specificity - 1 AS youden FROM m),
u AS (
  SELECT i, threshold, 'f1' AS metric, f1 AS value FROM s
  UNION ALL SELECT i, threshold, 'precision', precision FROM s
  UNION ALL SELECT i, threshold, 'recall', recall FROM s
  UNION ALL SELECT i, threshold, 'accuracy', accuracy FROM s
  UNION ALL SELECT i, threshold, 'balanced_accuracy', balanced_accuracy FROM s
  UNION ALL SELECT i, threshold, 'youden', youden FROM s
),
b AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, threshold ASC) AS rn FROM u),
dflt AS (SELECT metric, value AS default_value FROM u WHERE i = 50)
SELECT b.metric, b.threshold AS best_threshold, b.value AS best_value, dflt.default_value, b.value - dflt.default_value AS gain
FROM b JOIN dflt USING (metric) WHERE b.rn = 1
