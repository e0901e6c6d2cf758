-- Confusion counts and rates per model version at threshold 0.5.
WITH l AS (SELECT DISTINCT * FROM prediction_log WHERE label IS NOT NULL),
c AS (SELECT model_version,
             count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
             count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
             count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
      FROM l GROUP BY model_version),
m AS (SELECT *, CASE WHEN (tp + fp) <> 0 THEN (tp) / (tp + fp) ELSE 0.0 END AS precision, CASE WHEN (tp + fn) <> 0 THEN (tp) / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT model_version, tn, fp, fn, tp,
       CASE WHEN (tp + tn + fp + fn) <> 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy, precision, recall,
       CASE WHEN (precision + recall) <> 0 THEN (2 * precision * recall) / (precision + recall) ELSE 0.0 END AS f1,
       CASE WHEN (tn + fp) <> 0 THEN (tn) / (tn + fp) ELSE 0.0 END AS specificity,
       CASE WHEN (fp + tn) <> 0 THEN (fp) / (fp + tn) ELSE 0.0 END AS fpr
FROM m
