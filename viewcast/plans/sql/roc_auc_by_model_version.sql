-- AUC per model version, ties counted as one half.
WITH l AS (SELECT DISTINCT * FROM prediction_log WHERE label IS NOT NULL),
s AS (SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM l GROUP BY model_version, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT model_version, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY model_version
