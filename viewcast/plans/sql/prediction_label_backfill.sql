-- The prediction log with missing labels filled from the video feed.
WITH l AS (SELECT DISTINCT * FROM prediction_log),
f AS (SELECT video_id, max(CASE WHEN lower(trim(is_trending)) IN ('1', '1.0', 'true') THEN 1
                                WHEN lower(trim(is_trending)) IN ('0', '0.0', 'false') THEN 0 END) AS feed
      FROM videos WHERE video_id IS NOT NULL GROUP BY video_id)
SELECT prediction_id, l.video_id, model_version, scored_at, score, coalesce(label, feed) AS label,
       CASE WHEN label IS NOT NULL THEN 'logged' WHEN feed IS NOT NULL THEN 'feed' ELSE 'unknown' END AS label_source,
       coalesce(label <> feed, false) AS conflict
FROM l LEFT JOIN f USING (video_id)
