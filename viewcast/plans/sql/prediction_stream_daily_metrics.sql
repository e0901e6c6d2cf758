-- Per model version and day of scoring: volume, labelled rows, mean score and confusion at 0.5.
WITH l AS (SELECT DISTINCT * FROM prediction_log)
SELECT model_version, CAST(scored_at AS DATE) AS day, count(*) AS scored, count(label) AS labelled, avg(score) AS mean_score,
       count(*) FILTER (WHERE score >= 0.5) AS predicted_positive,
       count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
       count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
       count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn
FROM l GROUP BY model_version, CAST(scored_at AS DATE)
